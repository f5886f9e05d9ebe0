"""Incremental credential scanning across all versions of each text.

Texts are content-addressed blobs, keyed by SHA-256. A ledger records which rule versions have
scanned each blob and what they found. A run scans only the (blob, rule version) pairs missing from
the ledger, and joins the findings back to every current or historical path that contains the blob.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.functions.vectors import array_literal, flatten_lists
from placelight.llm.batches import split_batches
from placelight.llm.words import sanitize_utf8, text_or_empty
from placelight.operators.bounded import create_local_dataframe
from placelight.operators.joins import can_broadcast, lookup
from placelight.sources.files import exists
from placelight.sources.scratch import materialize, temporary_tables

_LEDGER_SCHEMA = (
    "blob binary, scanned array<string>, "
    "found array<struct<version: string, start: long, end: long>>"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct({"version": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a regex.

    The pattern must be valid in both Python and RE2, so it cannot use look-around. A match is
    dropped if its capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that editing a rule triggers a full rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each full match, as 0-based code point offsets."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span() for m in matches if len(m[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules, plus the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})*)",
    ),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{32,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table of scanned blobs and their findings.

    It stores offsets, never the secrets themselves. Each row records a scan together with its
    findings, so a run that fails midway loses nothing, and duplicate rows are harmless.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = RULES

    def scan(
        self,
        documents: DataFrame,
        *,
        path: Sequence[str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Update the ledger, and return each row's ``path`` columns, ``blob`` and ``findings``.

        The ``path`` columns identify a document version, such as a file name and a commit.
        Findings are structs of ``kind``, ``start`` and ``end``, sorted by start and then by rule
        order. Findings from rules no longer in use are excluded. A null text is treated as empty
        and has no findings. Duplicate rows and rows with null paths are preserved, and empty
        input returns no rows.
        """
        keyed = documents.select(
            F.struct(*path).alias("path"), F.col(text).alias("text")
        )
        paths = materialize(
            _with_content_and_path_hashes(keyed).drop("text"), "blob-paths"
        )
        self._update(keyed, paths)
        path_findings = lookup(paths, self._findings(), ["blob"], spread_by=["holder"])
        return path_findings.select(
            "path.*",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def redact(
        self,
        documents: DataFrame,
        *,
        path: Sequence[str] = ("doc_id",),
        text: str = "text",
        mask: str = "[REDACTED]",
    ) -> DataFrame:
        """Update the ledger, and return all rows with their secrets replaced by ``mask``.

        Overlapping or adjacent findings share one mask. Texts without findings, including null
        texts, and all other columns are unchanged.
        """

        @F.arrow_udf("string")
        def mask_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), findings.to_pylist(), strict=True)
            return pa.array(
                [spans and _mask_secrets(raw, spans, mask) for raw, spans in rows],
                "string",
            )

        keyed = documents.select(
            F.struct(*path).alias("path"),
            F.col(text).alias("text"),
            F.struct("*").alias("row"),
        )
        self._update(keyed, _with_content_and_path_hashes(keyed))
        rows = _with_content_and_path_hashes(keyed).drop("text")
        original = F.col("row")[text]
        redacted = mask_texts(
            F.when(F.col("findings").isNotNull(), sanitize_utf8(original)), "findings"
        )
        return (
            lookup(rows, self._findings(), ["blob"], spread_by=["holder"])
            .select(
                F.col("row")
                .withField(text, F.coalesce(redacted, original))
                .alias("row")
            )
            .select("row.*")
        )

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with rule versions ``scanned`` and spans ``found``."""
        if exists(self.spark, self.folder):
            return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)
        return create_local_dataframe(self.spark, [], _LEDGER_SCHEMA)

    def _update(self, keyed: DataFrame, paths: DataFrame) -> None:
        """Scan each blob with its pending rule versions, reading it from only one of its paths."""
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        )
        pending_versions = F.array_except(
            self._of_rules("version"), F.coalesce("seen", F.array())
        )
        pending = (
            paths.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(seen, "blob", "left")
            .select("blob", "holder", pending_versions.alias("scanned"))
            .filter(F.size("scanned") > 0)
        )
        rules = list(self.rules)
        with temporary_tables():
            pending = materialize(pending, "unseen-blobs")
            if pending.isEmpty():
                return
            # The path hash (holder) in the join key spreads a blob's duplicates across tasks.
            pending = pending.hint(
                "broadcast" if can_broadcast(pending) else "shuffle_hash"
            )
            texts = _with_content_and_path_hashes(keyed).join(
                pending, ["blob", "holder"]
            )
            scans = texts.select(
                "blob", "scanned", sanitize_utf8("text").alias("text")
            ).mapInArrow(lambda batches: _scan(batches, rules), _LEDGER_SCHEMA)
            scans.write.mode("append").parquet(self.folder)

    def _findings(self) -> DataFrame:
        """Return the findings of the current rules, for the few blobs that have any."""
        spans = (
            self.entries()
            .select("blob", F.inline("found"))
            .withColumn(
                "rule",
                F.array_position(self._of_rules("version"), F.col("version")) - 1,
            )
            .filter(F.col("rule") >= 0)
        )
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
            lambda span: F.struct(
                self._of_rules("kind")[span["rule"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return materialize(
            spans.groupBy("blob").agg(findings.alias("findings")), "findings"
        )

    def _of_rules(self, attribute: str) -> Column:
        return array_literal(
            (getattr(rule, attribute) for rule in self.rules), "string"
        )


def _with_content_and_path_hashes(keyed: DataFrame) -> DataFrame:
    # The fallback is never used; it stops joins from rehashing each text for a null check.
    content_hash = F.coalesce(F.unhex(F.sha2(text_or_empty("text"), 256)), F.lit(b""))
    return keyed.withColumns({"blob": content_hash, "holder": F.xxhash64("path")})


def _deduplicate_blobs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row per blob, since rows with the same path and text all pass the join."""
    first_indices = pc.index_in(pc.unique(batch["blob"]), batch["blob"])
    return batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _scan(
    batches: Iterator[pa.RecordBatch], rules: list[SecretRule]
) -> Iterator[pa.RecordBatch]:
    """Prefilter texts with RE2 in linear time, then locate spans in the few matches with Python."""
    for batch in split_batches(map(_deduplicate_blobs, batches)):
        findings = [[] for _ in range(batch.num_rows)]
        row_indices, versions = flatten_lists(batch["scanned"])
        for rule in rules:
            version = rule.version
            rows = row_indices[
                pc.equal(versions, version).to_numpy(zero_copy_only=False)
            ]
            has_match = pc.match_substring_regex(batch["text"].take(rows), rule.pattern)
            for row in rows[has_match.fill_null(False).to_numpy(zero_copy_only=False)]:
                findings[row] += [
                    (version, *span) for span in rule.spans(batch["text"][row].as_py())
                ]
        yield batch.select(["blob", "scanned"]).append_column(
            "found", pa.array(findings, _FINDINGS_TYPE)
        )


def _mask_secrets(text: str, findings: list[dict], mask: str) -> str:
    parts, masked_end = [], 0
    for finding in findings:
        if not parts or finding["start"] > masked_end:
            parts += [text[masked_end : finding["start"]], mask]
        masked_end = max(masked_end, finding["end"])
    return "".join([*parts, text[masked_end:]])

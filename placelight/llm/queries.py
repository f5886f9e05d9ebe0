"""Queries that run the corpus operators on whole tables, given a session and a data directory."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.llm import mixing, packing, quality, secrets, token_counts, url_filter
from placelight.llm.jaccard import JaccardJoin
from placelight.llm.language import LanguageModel
from placelight.llm.neighbours import HilbertKnnSearch
from placelight.llm.toxicity import ToxicityModel
from placelight.llm.words import word_count
from placelight.operators.bounded import input_bytes, create_local_dataframe
from placelight.sources.files import join_path
from placelight.sources.scratch import resolve_output_folder, materialize

# The crawl's URL rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.7

_SMALL_TABLE_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it has only a few small files."""
    documents = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        input_bytes(documents) <= _SMALL_TABLE_BYTES
        and len(documents.inputFiles()) < parallelism
    ):
        return documents.repartition(parallelism, "doc_id")
    return documents


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine, of each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return HilbertKnnSearch(k=5).search(embeddings, F.col("vec_id") % 50 == 0).matches


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_repartitioned_documents(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    predictions = LanguageModel.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to batches of similar-length sequences, using word count as the length."""
    return packing.pack_batches(
        read_corpus_table(spark, data_dir, "documents"), word_count("text")
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens and attribute them to its paragraphs."""
    documents = read_repartitioned_documents(spark, data_dir)
    text = F.col("text")
    paragraphs = token_counts.paragraph_sections(text)
    return token_counts.attribute_tokens(
        documents, text, paragraphs, vocabulary=vocabulary
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = create_local_dataframe(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 85% Jaccard similarity on four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(shingle_words=4, threshold=0.85).components(documents)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the rules it fails, and whether it is kept."""
    return quality.apply_policy(_quality_ledger(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each quality rule, and those that fail only that rule."""
    return quality.compute_rule_ablations(_quality_ledger(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    documents = read_repartitioned_documents(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = ToxicityModel.fit(documents, labels).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def training_mix(documents: DataFrame) -> mixing.MixResult:
    """Build a mix with 1.5x the words, at most two copies per document and similar typical length.

    The slack stops the length constraint from distorting sources with very dissimilar documents.
    """
    return mixing.mix_sources(
        documents,
        word_count("text"),
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        volume=1.5,
        max_copies=2,
        moments=[mixing.MomentConstraint(F.log1p(F.octet_length("text")))],
        slack=0.25,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the training mix takes from each document."""
    return training_mix(read_corpus_table(spark, data_dir, "documents")).plan


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate the secrets in each document. With a ``ledger_dir``, later runs are incremental.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` hashes that list for the
    base rules only, so it stays comparable when the other rules change.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        labels = F.transform(
            findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    ledger = secrets.SecretLedger(spark, resolve_output_folder(spark, ledger_dir))
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        "blob",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        quality.build_ledger(read_repartitioned_documents(spark, data_dir)),
        "quality-ledger",
    )

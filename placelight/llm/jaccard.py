"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

1. Compute the document frequency of every shingle across the corpus, in packed blocks.
2. Generate signatures for each distinct set from its rarest shingles
   (`shingles.prefix_signatures`). Most documents have so many unique shingles that they get no
   signatures and are pruned here.
3. Sets that share a signature and pass the size and position filters are candidates. Candidate
   pairs are never materialized. Instead, sets are assigned to bounded-size blocks by the leader
   of their most frequent signature, and each block is verified with matrix products.
4. Sets that share a signature with another block are also compared against that block. When only
   components are needed, already connected sets skip this step, so the cost of a cluster of
   near-duplicates is linear in its size.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelight.llm import shingles
from placelight.llm.batches import run_starts
from placelight.llm.components import connected_components
from placelight.operators.joins import lookup
from placelight.operators.skew import repeat_rows
from placelight.session import session_settings
from placelight.sources.scratch import ScratchFolder, materialize, temporary_tables

_SIGNATURE_SCHEMA = (
    "id long, copies long, size long, digest binary, "
    "signatures array<long>, lacking array<long>, text string"
)
# Counting shuffles the whole corpus, so delete the shuffle files once the result is stored.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BYTES_PER_ROW = 64
_SETS_PER_BLOCK = 768
# Heavily duplicated rows are tracked by hash bucket, which bounds the size of the collected list.
_HASH_CLASSES = 4096


class JoinResult(NamedTuple):
    """All similar pairs in a corpus, with identical sets collapsed to one representative.

    Attributes:
        links: Pairs of representatives, ``left_id`` < ``right_id``, and their ``similarity``.
        members: The key, ``n_shingles`` and ``representative_id`` of each input row.
    """

    links: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words have no
    shingles and never match; rows with a null key never match either. Rows that share a key are
    treated as one document with the matches of all its texts. Empty input gives empty output.

    Attributes:
        key: Name of the integer document ID column.
        chunk_bytes: Approximate amount of text a task shingles at a time. Memory usage is about
            twenty times this value.
        max_chunk_bytes: Maximum size that chunks grow to. Counts pack efficiently when a chunk is
            ten times the square root of the corpus size in bytes, so chunks grow once the corpus
            exceeds 400 GB. The default suits 100 TB.
        block_shingles: Approximate number of shingles per candidate block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    key: str = "doc_id"
    text: str = "text"
    chunk_bytes: int = 6 << 20
    max_chunk_bytes: int = 96 << 20
    block_shingles: int = 400_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and up to 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id`` (its component's min key)."""
        with temporary_tables():
            members, candidates, postings = self._index(documents)
            edges = self._verify(
                _initial_block_assignments(postings), candidates, spanning=True
            )
            roots = connected_components(edges)
            cross_block = self._visiting_seats(_flag_unconnected_sets(postings, roots))
            if not cross_block.isEmpty():
                edges = self._verify(cross_block, candidates, spanning=True).select(
                    "left", "right"
                )
                roots = connected_components(edges.union(roots))
            labelled = _with_root(members, roots, "representative", "component_id")
            return self._per_row(labelled, F.col("component_id"))

    def join(self, documents: DataFrame) -> JoinResult:
        """Return all similar pairs of distinct sets; n near-duplicates can yield O(n^2) pairs."""
        with temporary_tables():
            members, candidates, postings = self._index(documents)
            cross_block = self._visiting_seats(
                postings.withColumn("is_outsider", F.lit(True))
            )
            edges = self._verify(
                _initial_block_assignments(postings).union(cross_block),
                candidates,
                spanning=False,
            )
            edges = edges.filter("left != right").toDF(
                "left_id", "right_id", "similarity"
            )
            representative = F.col("representative").alias("representative_id")
            return JoinResult(
                _write_to_scratch(edges.distinct()),
                self._per_row(members, representative),
            )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep one row with the smallest key per component, plus all rows with a null key."""
        labelled = self.components(documents).withColumnRenamed(self.key, "id")
        duplicate_ids = materialize(
            labelled.filter("id != component_id").select("id").distinct(), "later"
        )
        rows = documents.select(self._id(), F.struct("*").alias("row"))
        row_num = F.row_number().over(
            Window.partitionBy("id").orderBy(F.col("row")[self.text])
        )
        first_rows = (
            rows.filter("id IS NOT NULL")
            .withColumn("place", row_num)
            .filter("place = 1")
        )
        deduplicated = first_rows.join(duplicate_ids, "id", "left_anti").select("row.*")
        return deduplicated.union(rows.filter("id IS NULL").select("row.*"))

    def n_chunks(self, corpus_bytes: int) -> int:
        """Return the number of chunks for counting; each sends a packed row to that many shards."""
        efficient_chunk_bytes = min(10 * math.isqrt(corpus_bytes), self.max_chunk_bytes)
        return math.ceil(corpus_bytes / max(self.chunk_bytes, efficient_chunk_bytes))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _id(self) -> Column:
        return F.col(self.key).cast("long").alias("id")

    def _per_row(self, members: DataFrame, label: Column) -> DataFrame:
        """Return each member's key, size and label, repeated once per original input row."""
        output_cols = [
            F.col("id").alias(self.key),
            F.col("size").alias("n_shingles"),
            label,
        ]
        stored = _write_to_scratch(
            members.select(*output_cols, F.col("copies").alias("_copies"))
        )
        return repeat_rows(stored, "_copies", "_copy").drop("_copy")

    def _index(self, documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's representative, the representatives with signatures, and postings."""
        texts = documents.select(self._id(), F.col(self.text).alias("text"))
        with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            signatures = materialize(self._signed(texts), "signed")
        rows = signatures.select("id", "copies", "size", "digest")
        id_ranges = rows.groupBy("digest").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        duplicate_sets = materialize(
            id_ranges.filter("first < last").drop("last"), "copied-sets"
        )
        members = lookup(rows, duplicate_sets, ["digest"], spread_by=["id"])
        members = members.withColumn("representative", F.coalesce("first", "id"))
        first = F.min_by(F.struct("id", "size", "signatures", "lacking", "text"), "id")
        distinct = (
            signatures.filter("text IS NOT NULL")
            .groupBy("digest")
            .agg(first.alias("first"))
        )
        candidates = materialize(distinct.select("first.*"), "candidates")
        return (
            members,
            candidates,
            self._with_homes(_shared_postings(candidates, self._ratio)),
        )

    def _folded(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Collapse heavily duplicated rows; return rows with ``copies`` and their estimated bytes.

        Identical rows hash to the same chunk. If they would fill a quarter of it, they are
        pre-aggregated into one row before the shuffle. Nearly all other rows skip this step.
        """
        row_hash = F.xxhash64("id", "text")
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW
        hash_counts = texts.groupBy(
            row_hash.alias("draw"), row_bytes.alias("weight")
        ).count()
        is_skewed = (F.col("count") - 1) * F.col("weight") > self.chunk_bytes / 4
        total_bytes, skewed_buckets = hash_counts.agg(
            F.sum(F.when(is_skewed, 1).otherwise(F.col("count")) * F.col("weight")),
            F.collect_set(F.when(is_skewed, F.pmod("draw", F.lit(_HASH_CLASSES)))),
        ).first()
        rows = texts.withColumn("copies", F.lit(1).cast("long"))
        if skewed_buckets:
            in_skewed_bucket = F.pmod(row_hash, F.lit(_HASH_CLASSES)).isin(
                skewed_buckets
            )
            aggregated = texts.filter(in_skewed_bucket).groupBy("id", "text").count()
            rows = rows.filter(~in_skewed_bucket).union(aggregated)
        return rows, total_bytes or 0

    def _signed(self, texts: DataFrame) -> DataFrame:
        """Count shingle frequencies and compute the prefix signatures of each text.

        Texts are hash-partitioned into chunks, and shingles into the same number of shards. Each
        chunk sends one packed row of distinct shingles to each shard, so even the most frequent
        shingle is shuffled only once per chunk. Frequency levels are returned in the same order.
        """
        texts, total_bytes = self._folded(texts)
        n_partitions = max(
            self.n_chunks(total_bytes),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        width, ratio = self.shingle_words, self._ratio
        chunks = texts.withColumn(
            "chunk", F.pmod(F.xxhash64("id", "text"), F.lit(n_partitions))
        )
        levels = (
            chunks.groupBy("chunk")
            .applyInArrow(
                lambda rows: _count_chunk(rows, width, n_partitions),
                "sender long, shard long, slots binary, counts binary",
            )
            .groupBy("shard")
            .applyInArrow(
                _compute_shard_levels, "sender long, shard long, levels binary"
            )
        )
        return (
            chunks.groupBy("chunk")
            .cogroup(levels.groupBy("sender"))
            .applyInArrow(
                lambda rows, replies: _sign_chunk(
                    rows, replies, width, n_partitions, ratio
                ),
                _SIGNATURE_SCHEMA,
            )
        )

    def _with_homes(self, postings: DataFrame) -> DataFrame:
        """Add each set's ``home`` (the leader of its most frequent signature) and ``block``."""
        set_leaders = postings.groupBy("id").agg(
            F.min_by("leader", F.struct(-F.col("crowd"), "leader")).alias("home"),
            F.max("size").alias("size"),
        )
        blocks = self._in_blocks(materialize(set_leaders, "homes"), "home").select(
            "id", "home", "block"
        )
        return materialize(postings.join(blocks, "id"), "seated-postings")

    def _in_blocks(self, sets: DataFrame, group: str) -> DataFrame:
        """Hash-partition each group into blocks, based on the number and sizes of its sets."""
        load = F.greatest(
            F.col("size") / self.block_shingles, F.lit(1 / _SETS_PER_BLOCK)
        )
        counts = sets.groupBy(group).agg(
            F.ceil(F.sum(F.least(load, F.lit(1)))).alias("n_blocks")
        )
        block = F.xxhash64(group, F.pmod(F.xxhash64("id"), "n_blocks"))
        return lookup(sets, counts, [group], spread_by=["id"]).withColumn(
            "block", block
        )

    def _visiting_seats(self, postings: DataFrame) -> DataFrame:
        """Assign ``is_outsider`` sets for comparison with other blocks that share a signature.

        The join is between blocks rather than individual sets. If all sets on both sides are
        flagged, comparing in one direction is enough.
        """
        flagged_id = F.when(F.col("is_outsider"), F.col("id"))
        block_postings = postings.groupBy("signature", "block").agg(
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
            F.bool_and("is_outsider").alias("all_outsiders"),
            F.sort_array(F.collect_set(flagged_id)).alias("outsiders"),
        )
        block_postings = materialize(block_postings, "parties")
        probe_groups = block_postings.filter(F.size("outsiders") > 0).select(
            "signature",
            F.struct("block", "size", "largest_partner", "outsiders").alias("guest"),
        )
        probe_ids = F.array_distinct(F.flatten(F.collect_set("guest.outsiders")))
        probes = (
            lookup(
                block_postings,
                probe_groups,
                ["signature"],
                spread_by=["block"],
                how="inner",
            )
            .filter(
                "guest.block < block OR (guest.block > block AND NOT all_outsiders)"
            )
            .filter("guest.size <= largest_partner AND size <= guest.largest_partner")
            .groupBy(F.col("block").alias("host"), "guest.block")
            .agg(probe_ids.alias("ids"))
            .select("host", F.explode("ids").alias("id"))
        )
        block_members = postings.groupBy("id", "block").agg(F.max("size").alias("size"))
        probes = materialize(probes.join(block_members.drop("block"), "id"), "visits")
        probe_assignments = materialize(self._in_blocks(probes, "host"), "meetings")
        target_assignments = lookup(
            probe_assignments.select("host", "block").distinct(),
            block_members.withColumnRenamed("block", "host"),
            ["host"],
            spread_by=["block"],
            how="inner",
        )
        return probe_assignments.select("block", "id").union(
            target_assignments.select("block", "id")
        )

    def _verify(
        self, assignments: DataFrame, candidates: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return verified pairs per block or, if ``spanning``, one star graph per component."""
        width, ratio = self.shingle_words, self._ratio
        texts = candidates.select("id", "text")
        return (
            lookup(assignments, texts, ["id"], spread_by=["block"], how="inner")
            .groupBy("block")
            .applyInArrow(
                lambda rows: _verify_block(rows, width, ratio, spanning),
                "left long, right long, similarity double",
            )
        )


def _write_to_scratch(df: DataFrame) -> DataFrame:
    return ScratchFolder(df.sparkSession, "jaccard").store(df)


def _shared_postings(candidates: DataFrame, ratio: Fraction) -> DataFrame:
    """Return postings that could yield a match, with their set count (``crowd``) and ``leader``.

    Sets of sizes a and b need an overlap of (a + b) * t / (1 + t), so the shingles remaining for
    a signature bound the size of a matching set. The leader is the set with the lowest ``lacking``.
    """
    overlap = f"(size - lacking) * {ratio.numerator + ratio.denominator}"
    entries = F.inline(F.arrays_zip("signatures", "lacking")).alias(
        "signature", "lacking"
    )
    postings = candidates.select("id", "size", entries).withColumn(
        "largest_partner", F.expr(f"{overlap} DIV {ratio.numerator} - size")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("crowd"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
        F.min(F.struct("lacking", "id"))["id"].alias("leader"),
    )
    signature_stats = signature_stats.filter("crowd > 1")
    shared = lookup(
        postings, signature_stats, ["signature"], spread_by=["id"], how="inner"
    )
    size_filtered = shared.filter("smallest <= largest_partner AND size <= largest")
    return materialize(size_filtered.drop("smallest", "largest", "lacking"), "postings")


def _initial_block_assignments(postings: DataFrame) -> DataFrame:
    """Return a (block, id) row for each set and for the leader of each block."""
    sets = postings.select("block", "id", "home").distinct()
    return sets.select("block", F.explode(F.array("id", "home")).alias("id")).distinct()


def _with_root(
    rows: DataFrame, roots: DataFrame, node_col: str, name: str
) -> DataFrame:
    joined = lookup(
        rows, roots.toDF(node_col, name), [node_col], spread_by=rows.columns
    )
    return joined.withColumn(name, F.coalesce(name, node_col))


def _flag_unconnected_sets(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag sets not yet connected to a signature's leader; the rest already share a component."""
    with_roots = _with_root(
        _with_root(postings, roots, "id", "root"), roots, "leader", "leader_root"
    )
    return with_roots.withColumn("is_outsider", F.col("root") != F.col("leader_root"))


def _counting_keys(sets: list[np.ndarray], n_shards: int) -> np.ndarray:
    """Map each token to a shard and a 32-bit slot. Collisions only overestimate frequencies."""
    tokens = np.concatenate(sets)
    return ((tokens >> 32) % n_shards << 32) | (tokens & 0xFFFFFFFF)


def _count_chunk(rows: pa.Table, width: int, n_shards: int) -> pa.Table:
    keys = _counting_keys(shingles.shingle_sets(rows["text"], width), n_shards)
    keys, counts = np.unique(keys, return_counts=True)
    shards = (keys >> 32).astype(np.int64)
    starts = np.flatnonzero(run_starts(shards))
    return pa.table(
        {
            "sender": pa.repeat(rows["chunk"][0], len(starts)),
            "shard": shards[starts],
            "slots": _pack_segments(keys.astype(np.uint32), starts),
            "counts": _pack_segments(counts.astype(np.uint32), starts),
        }
    )


def _compute_shard_levels(blocks: pa.Table) -> pa.Table:
    _, slot_indices = np.unique(
        _unpack_segments(blocks["slots"], np.uint32), return_inverse=True
    )
    totals = np.bincount(slot_indices, _unpack_segments(blocks["counts"], np.uint32))
    lengths = pc.binary_length(blocks["slots"]).to_numpy() // np.uint32().itemsize
    levels = _pack_segments(
        shingles.frequency_levels(totals)[slot_indices], np.cumsum(lengths) - lengths
    )
    return blocks.select(["sender", "shard"]).append_column("levels", levels)


def _sign_chunk(
    rows: pa.Table, replies: pa.Table, width: int, n_shards: int, ratio: Fraction
) -> pa.Table:
    """Return `_SIGNATURE_SCHEMA` rows. Only candidates keep their text, for verification."""
    sets = shingles.shingle_sets(rows["text"], width)
    sizes = np.array([len(tokens) for tokens in sets])
    _, key_indices = np.unique(_counting_keys(sets, n_shards), return_inverse=True)
    levels = _unpack_segments(replies.sort_by("shard")["levels"], np.uint8)[key_indices]
    prefixes = [
        shingles.prefix_signatures(tokens, set_levels, ratio)
        for tokens, set_levels in zip(
            sets, np.split(levels, np.cumsum(sizes)[:-1]), strict=True
        )
    ]
    signatures, missing_counts = (
        pa.array(part, pa.list_(pa.int64())) for part in zip(*prefixes)
    )
    digests = [xxhash.xxh3_128_digest(tokens) for tokens in sets]
    can_match = (sizes > 0) & rows["id"].is_valid().to_numpy()
    is_candidate = can_match & (signatures.value_lengths().to_numpy() > 0)
    return pa.table(
        {
            "id": rows["id"],
            "copies": rows["copies"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary(), mask=~can_match),
            "signatures": signatures,
            "lacking": missing_counts,
            "text": pc.if_else(is_candidate, rows["text"], None),
        }
    )


def _verify_block(
    rows: pa.Table, width: int, ratio: Fraction, spanning: bool
) -> pa.Table:
    rows = rows.sort_by("id")
    similarity = shingles.similarity_matrix(
        shingles.shingle_sets(rows["text"], width), ratio
    )
    if spanning:
        roots = shingles.component_labels(similarity > 0)
        right = np.flatnonzero(roots != np.arange(len(roots)))
        left = roots[right]
    else:
        left, right = np.nonzero(np.triu(similarity, 1))
    ids = rows["id"].to_numpy()
    return pa.table(
        {"left": ids[left], "right": ids[right], "similarity": similarity[left, right]}
    )


def _pack_segments(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array at ``starts`` and pack each segment into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_segments(blocks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_numpy()), dtype)

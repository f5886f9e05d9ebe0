"""Length-bucketed sequence batching, with bucket boundaries that minimize padding.

The length histogram has at most ``max_length`` rows, regardless of corpus size. Dynamic
programming over it gives the optimal boundaries and each bucket's batch offset, so a single range
shuffle of ids and lengths is enough to assign every sequence to a batch.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.vectors import array_literal
from placelight.operators.joins import lookup
from placelight.operators.ranking import with_global_row_number
from placelight.operators.skew import repeat_rows
from placelight.sources.scratch import materialize


def pack_batches(
    documents: DataFrame,
    length: Column,
    *,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Assign every document's tokens to batches of at most ``token_budget`` padded tokens.

    A document longer than ``max_length`` is split into chunks, never truncated. Within a bucket,
    sequences are shuffled by ``seed`` and all batches but the last are full. Skewed buckets and
    duplicates of a single row are still distributed across tasks.

    Returns one row per sequence: the key, ``copy`` (0-based, for duplicate rows), ``piece``,
    ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. A
    document of null or zero length gets one row with 0 tokens and nulls in the last four columns.
    Null keys are treated like any other key, and empty input returns no rows.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a token budget of max_length or more"
        )
    token_count = F.greatest(length.cast("long"), F.lit(0))
    lengths = documents.select(F.col(key).alias("key"), token_count.alias("length"))
    sequences = materialize(_split_into_sequences(lengths, max_length), "sequences")
    non_empty = sequences.filter(F.col("n_tokens") > 0)
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = optimal_bucket_boundaries(histogram, n_buckets)

    bucket_by_length = [
        bisect_left(boundaries, size) for size in range(max(boundaries, default=0) + 1)
    ]
    counts = [0] * len(boundaries)
    for size, count in histogram.items():
        counts[bucket_by_length[size]] += count
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    n_batches = [
        -(-count // batch_size)
        for count, batch_size in zip(counts, batch_sizes, strict=True)
    ]

    bucketed = non_empty.withColumns(
        {
            "bucket": array_literal(bucket_by_length, "int")[F.col("n_tokens")],
            "draw": F.xxhash64(F.lit(seed), "key", "copy", "piece"),
        }
    )
    ordered = with_global_row_number(
        bucketed, ["bucket", "draw", *sequences.columns], "position"
    )
    position_in_bucket = F.col("position") - _lookup_by_bucket(
        accumulate(counts, initial=0)
    )
    batch_in_bucket = F.call_function(
        "div", position_in_bucket, _lookup_by_bucket(batch_sizes)
    )
    assignments = ordered.select(
        *sequences.columns,
        "bucket",
        _lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (_lookup_by_bucket(accumulate(n_batches, initial=0)) + batch_in_bucket).alias(
            "batch_id"
        ),
        (position_in_bucket % _lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )
    empty = sequences.filter(F.col("n_tokens") == 0)
    return assignments.unionByName(empty, allowMissingColumns=True).withColumnRenamed(
        "key", key
    )


def build_token_batches(
    documents: DataFrame,
    tokens: Column,
    pad_token: int | str,
    *,
    max_length: int = 4096,
    key: str = "doc_id",
    **options: int,
) -> DataFrame:
    """Build padded batches from each document's ``tokens`` array, as assigned by `pack_batches`.

    Returns one row per batch: ``batch_id``, ``padded_length`` and ``sequences`` ordered by slot,
    each with its key, ``token_start``, ``n_tokens`` and padded ``tokens``. The token budget
    limits the row size.
    """
    # The content hash distinguishes documents that share a key.
    document_key = F.struct(F.col("key"), F.xxhash64("tokens").alias("content")).alias(
        "document"
    )
    tokenized = documents.select(F.col(key).alias("key"), tokens.alias("tokens"))
    tokenized = materialize(tokenized.select(document_key, "tokens"), "tokens")
    assignments = pack_batches(
        tokenized, F.size("tokens"), max_length=max_length, key="document", **options
    )
    offsets = _chunk_offsets(F.size("tokens"), max_length)
    slices = F.transform(
        offsets, lambda offset: F.slice("tokens", offset + 1, max_length)
    )
    chunks = tokenized.select(
        "document", F.posexplode(slices).alias("piece", "tokens")
    ).distinct()
    padding = F.array_repeat(
        F.lit(pad_token), F.col("padded_length") - F.col("n_tokens")
    )
    sequence = F.struct(
        "slot",
        F.col("document.key").alias(key),
        "token_start",
        "n_tokens",
        F.concat("tokens", padding).alias("tokens"),
    )
    return (
        lookup(
            assignments.filter("n_tokens > 0"),
            chunks,
            ["document", "piece"],
            spread_by=["copy"],
        )
        .groupBy("batch_id", "padded_length")
        .agg(F.sort_array(F.collect_list(sequence)).alias("sequences"))
    )


def optimal_bucket_boundaries(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` padded lengths, in ascending order, that minimize padding."""
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    costs = [
        length * count for length, count in zip([0, *lengths], counts, strict=True)
    ]
    backpointers = [[0] * len(counts)]
    for _ in range(n_buckets - 1):
        costs, splits = _add_bucket(lengths, counts, costs)
        backpointers.append(splits)
    boundaries, prefix_end = [], len(lengths)
    while prefix_end:
        boundaries.append(lengths[prefix_end - 1])
        prefix_end = backpointers.pop()[prefix_end]
    return boundaries[::-1]


def _add_bucket(
    lengths: list[int], counts: list[int], costs: list[int]
) -> tuple[list[int], list[int]]:
    """Recompute the padded token cost of each prefix of ``lengths`` with one more bucket.

    Starting the last bucket at ``split`` costs ``costs[split] - counts[split] * length`` plus a
    term common to all splits. These are lines in ``length``, so their lower envelope gives the
    best split of every prefix in linear time (the convex hull trick). Returns the new costs and
    the split points.
    """

    def split_cost(split: int, length: int) -> int:
        return costs[split] - counts[split] * length

    def is_dominated(before: int, split: int, after: int) -> bool:
        rise = costs[split] - costs[before]
        run = counts[split] - counts[before]
        return (costs[after] - costs[before]) * run <= rise * (
            counts[after] - counts[before]
        )

    envelope, new_costs, splits = deque(), [0], [0]
    for i, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], i):
            envelope.pop()
        envelope.append(i)
        while len(envelope) > 1 and split_cost(envelope[1], length) < split_cost(
            envelope[0], length
        ):
            envelope.popleft()
        splits.append(envelope[0])
        new_costs.append(split_cost(envelope[0], length) + counts[i + 1] * length)
    return new_costs, splits


def _chunk_offsets(length: Column, max_length: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(max_length))


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    offsets = _chunk_offsets(F.col("length"), max_length)
    return (
        repeat_rows(lengths.groupBy("key", "length").count(), "count", "copy")
        .select("*", F.posexplode(offsets).alias("piece", "token_start"))
        .withColumn(
            "n_tokens",
            F.least(F.col("length") - F.col("token_start"), F.lit(max_length)),
        )
        .select("key", "copy", "piece", "token_start", F.col("n_tokens").cast("int"))
    )


def _lookup_by_bucket(values: Iterable[int]) -> Column:
    return array_literal(values, "long")[F.col("bucket")]

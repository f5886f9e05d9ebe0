"""Ranking, numbering and selecting rows without sorting a whole group in one task."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelight.functions.vectors import array_literal
from placelight.operators.joins import lookup, materialize_for_size_estimate
from placelight.sources.scratch import materialize

Order = Sequence[Column | str]

# Number of hash buckets in which per-partition top-k rows are merged before the final ranking.
_TOP_K_BUCKETS = 256
# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a partition.
_IDS_PER_PARTITION = 1 << 33


def latest_per_key(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the single row per group with the greatest ``order_by`` values; nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*by, *order_by)]
    latest_row = F.max(F.struct(*order_by, *other_cols)).alias("_row")
    return df.groupBy(*by).agg(latest_row).select(*by, "_row.*").select(*df.columns)


def filter_group_extremes(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    agg_func: Callable[[str], Column],
    *,
    spread_by: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return rows whose ``measure`` is within ``tolerance`` of their group's maximum or minimum.

    ``agg_func`` is ``F.max`` or ``F.min``. Rows with a null measure are excluded. The input is
    read twice.
    """
    extremes_df = df.groupBy(*by).agg(agg_func(measure).alias("_extreme"))
    extremes_df = materialize_for_size_estimate(extremes_df, "extremes")
    value, extreme = F.col(measure), F.col("_extreme")
    return (
        lookup(df, extremes_df, by, spread_by=spread_by, how="inner", nulls_equal=True)
        .filter((value == extreme) | (F.abs(value - extreme) <= tolerance))
        .select(*df.columns)
    )


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    name: str,
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add SQL's ``rank()`` by descending measure: ties share a rank and leave a gap.

    Only the distinct values of a group are sorted, not its rows.
    """
    window = Window.partitionBy(*by).orderBy(F.desc(measure))
    rank = F.sum("count").over(window) - F.col("count") + 1
    ranks_df = (
        df.groupBy(*by, measure)
        .count()
        .select(*by, measure, rank.cast("int").alias(name))
    )
    options = {"spread_by": spread_by, "keys_like": keys_like, "nulls_equal": True}
    return lookup(df, ranks_df, [*by, measure], **options).select(*df.columns, name)


def top_k(
    df: DataFrame, order_by: Order, k: int, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall, ranked from 1 in column ``name``.

    ``order_by`` must have no ties. The final sort handles at most ``256 * k`` rows per group.
    """

    def top_k_per_bucket(input_df: DataFrame, bucket: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by, "_heat").orderBy(*order_by))
        return (
            input_df.withColumn("_heat", bucket)
            .withColumn(name, rank)
            .filter(F.col(name) <= k)
        )

    candidate_df = top_k_per_bucket(
        df, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_BUCKETS))
    )
    return top_k_per_bucket(
        candidate_df, F.floor(F.col("_heat") / _TOP_K_BUCKETS)
    ).drop("_heat")


def pivot_top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    k: int,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Pivot the top ``k`` rows of each group into a single wide row.

    ``columns`` maps a column name pattern, such as ``src{}_rank``, to the value for each rank.
    Spark also applies the ``row_number`` limit before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    pivot_exprs = [
        F.max(F.when(F.col("_place") == rank, value)).alias(pattern.format(rank))
        for rank in range(1, k + 1)
        for pattern, value in columns.items()
    ]
    top_k_df = df.withColumn("_place", row_number).filter(F.col("_place") <= k)
    return top_k_df.groupBy(*by).agg(*pivot_exprs)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Order, weight: Column, name: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned and each partition is summed independently; only one total per
    partition is collected. The partitions are materialized because Spark would otherwise resample
    the range boundaries on each evaluation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum(weight).over(window) - weight
    return partitioned_df.withColumn(
        name, _range_offset(partitioned_df, weight) + local_sum
    ).drop("_range")


def with_global_row_number(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 0. ``order_by`` must have no ties.

    Equivalent to `with_exclusive_prefix_sum` with a weight of 1, but only needs a sort within
    each range partition.
    """
    index_cols = {
        "_range": F.spark_partition_id(),
        name: F.monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(sorted_df.withColumns(index_cols), "ranges")
    return partitioned_df.withColumn(
        name, _range_offset(partitioned_df, F.lit(1)) + F.col(name)
    ).drop("_range")


def _range_offset(partitioned_df: DataFrame, weight: Column) -> Column:
    """Return the total weight of all range partitions preceding each row's partition."""
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return array_literal(accumulate(ordered_totals, initial=0), "long")[F.col("_range")]


def deterministic_sample(
    df: DataFrame, key: str, size: int, seed: int, name: str
) -> DataFrame:
    """Return the first ``size`` rows ordered by ``md5('<seed>:<key>')``, numbered from 1.

    Hashes are uniformly distributed, so a hash threshold is estimated from the row count and only
    rows below it are sorted. In the rare case that too few qualify, the threshold is increased.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    hashed_df = df.withColumn("_draw", digest)
    fraction = (size + 6 * math.sqrt(size) + 10) / max(df.count(), 1)
    while fraction < 1:
        candidate_df = materialize(
            hashed_df.filter(F.col("_draw") < f"{int(fraction * 16**32):032x}"), "draws"
        )
        if candidate_df.count() >= size:
            hashed_df = candidate_df
            break
        fraction *= 4
    numbered_df = with_global_row_number(hashed_df, ["_draw", key], name).filter(
        F.col(name) < size
    )
    return numbered_df.withColumn(name, (F.col(name) + 1).cast("int")).drop("_draw")

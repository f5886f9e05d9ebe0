"""Data skew mitigation: hot key detection, salting and repartitioning."""

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.operators.bounded import input_bytes, create_local_dataframe
from placelight.sources.scratch import materialize

SALT = "_salt"
# Marks a pre-aggregated DataFrame and holds the number of input rows each row represents.
ROW_COUNT = "_row_count"

# Session settings: the input size up to which skew detection is skipped, and the sample fraction.
MIN_BYTES_SETTING = "spark.placelight.skew.minBytes"
SAMPLE_SETTING = "spark.placelight.skew.sampleFraction"
_DEFAULT_MIN_BYTES = 16 << 20
_DEFAULT_SAMPLE = 0.01

# Hot keys are split into salt buckets (slices), sized so this many fill an average shuffle
# partition.
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a set of columns, mapped from key hash to number of salt buckets.

    The mapping only controls partitioning. A missing or unnecessary entry affects a join's load
    balance but never its result.
    """

    columns: tuple[str, ...]
    slices: dict[int, int]

    def scatter(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row a salt, using a deterministic hash so task retries are safe."""
        salt = F.pmod(F.xxhash64(*spread_by), F.col("_slices")).cast("int")
        return self._with_slices(df).withColumn(SALT, salt).drop("_slices")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key. Only hot key rows are duplicated."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        return self._with_slices(df).withColumn(SALT, salts).drop("_slices")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        hot_keys_df = create_local_dataframe(
            df.sparkSession, list(self.slices.items()), "_key long, _slices int"
        )
        return (
            df.withColumn("_key", F.xxhash64(*self.columns))
            .join(F.broadcast(hot_keys_df), "_key", "left")
            .fillna({"_slices": 1})
            .drop("_key")
        )


class KeyProbe:
    """Detects and caches a DataFrame's hot keys for multiple joins, sampling it at most once."""

    def __init__(self, df: DataFrame):
        self.columns = df.columns
        self._frame = df
        self._answers: dict[tuple[str, ...], HotKeys | None] = {}
        self._lock = threading.Lock()

    def hot_keys(self, columns: Sequence[str]) -> HotKeys | None:
        """Return the result of `find_hot_keys` for these columns, caching it on first use."""
        columns = tuple(columns)
        with self._lock:
            if (
                ROW_COUNT not in self.columns
                and not self._answers
                and _is_large(self._frame)
            ):
                self._frame = materialize(_sample(self._frame), "key-sample")
            if columns not in self._answers:
                self._answers[columns] = find_hot_keys(self._frame, columns)
            return self._answers[columns]


def _is_large(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    return input_bytes(df) > int(conf.get(MIN_BYTES_SETTING, str(_DEFAULT_MIN_BYTES)))


def _sample(df: DataFrame) -> DataFrame:
    fraction = float(df.sparkSession.conf.get(SAMPLE_SETTING, str(_DEFAULT_SAMPLE)))
    return df.sample(fraction, seed=1).withColumn(ROW_COUNT, F.lit(1))


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys | None:
    """Return the keys that need multiple salt buckets, or None if none do or the input is small.

    Key frequencies come from `ROW_COUNT` if present and are otherwise estimated from a sample.
    There are always fewer hot keys than the target bucket count, which is capped at 100,000.
    """
    if ROW_COUNT not in df.columns:
        if not _is_large(df):
            return None
        df = _sample(df.select(*columns))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(n_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    counts = dict(
        df.select(F.xxhash64(*columns).alias("key"), ROW_COUNT)
        .rollup("key")
        .agg(F.sum(ROW_COUNT).alias("rows"))
        .orderBy(F.desc("rows"))
        .limit(n_buckets + 1)
        .collect()
    )
    bucket_size = max(1.0, counts.pop(None, 0) / n_buckets)
    buckets_per_key = {
        key: math.ceil(n / bucket_size) for key, n in counts.items() if n > bucket_size
    }
    return HotKeys(tuple(columns), buckets_per_key) if buckets_per_key else None


def has_oversized_key(hot_keys: HotKeys | None) -> bool:
    """Return whether any key has more rows than an average shuffle partition."""
    return (
        hot_keys is not None and max(hot_keys.slices.values()) > _SLICES_PER_PARTITION
    )


def cluster_by(
    df: DataFrame, columns: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """Repartition by common grouping columns so downstream aggregations share one shuffle.

    If any of these columns' ``hot_keys`` exceeds an average partition, the DataFrame is returned
    unchanged. Each aggregation then shuffles by its full grouping key after a map-side combine.
    """
    return df if has_oversized_key(hot_keys) else df.repartition(*columns)


def repeat_rows(
    df: DataFrame, count: str, name: str, slice_rows: int = 65_536
) -> DataFrame:
    """Explode each row into the number of copies in column ``count``, then drop that column.

    Copies are numbered from 0 in column ``name``. The first ``slice_rows`` are generated without a
    shuffle, and the rest in chunks of that size distributed across tasks. The input is read twice.
    """
    total = F.col(count).cast("long")
    step = F.lit(slice_rows).cast("long")
    first_chunk_df = df.filter(total > 0).withColumn(name, F.lit(0).cast("long"))
    overflow_df = df.filter(total > step).withColumn(
        name, F.explode(F.sequence(step, total - 1, step))
    )
    # Chunks are tiny until exploded; without an explicit partition count, AQE would coalesce them.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = first_chunk_df.union(
        overflow_df.repartition(n_partitions, *overflow_df.columns)
    )
    copy_indices = F.sequence(F.col(name), F.least(F.col(name) + step, total) - 1)
    return chunks_df.withColumn(name, F.explode(copy_indices)).drop(count)


def repartition_for_parallelism(stored: DataFrame, key: str) -> DataFrame:
    """Repartition a file-backed DataFrame by a unique key if it has fewer partitions than cores."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored.repartition(cores, key)
        if stored.rdd.getNumPartitions() < cores
        else stored
    )

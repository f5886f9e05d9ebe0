"""Equi-joins for a large left side whose join keys may be heavily skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import flag
from placelight.operators.bounded import input_bytes, get_conf_bytes
from placelight.operators.key_filter import KeyFilter
from placelight.operators.skew import SALT, KeyProbe, find_hot_keys
from placelight.sources.scratch import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size fits the session's broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return input_bytes(df) <= threshold


def materialize_for_size_estimate(df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate of large inputs so `lookup` can check its actual size."""
    return df if can_broadcast(df) else materialize(df, label)


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
    keys_like: DataFrame | KeyProbe | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed left side to a right side with few rows per key.

    The right side is broadcast if `can_broadcast` allows. That check uses input size, so the right
    side must be no larger than its inputs. Otherwise both sides are shuffled, and hot keys are
    salted to distribute their left rows across tasks.

    Args:
        spread_by: Left columns hashed to compute the salt. They should vary within a join key,
            so a row ID is ideal.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_equal: Whether null keys match each other.
        keys_like: A DataFrame to use for hot key detection that is cheaper to scan than ``left``
            and has a similar key distribution. It may omit some key columns, provided few right
            rows share each partial key, since those rows are replicated to every salt bucket.
            Lookups that share a `KeyProbe` for this DataFrame scan it only once.
        few_match: Whether most left rows are expected to be unmatched. If so, a Bloom filter
            excludes them from the shuffle, at the cost of reading both sides more than once.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")

    def join(lhs: DataFrame, rhs: DataFrame, keys: list[str]) -> DataFrame:
        return (
            null_safe_join(lhs, rhs, keys, how)
            if nulls_equal
            else lhs.join(rhs, keys, how)
        )

    if can_broadcast(right):
        return join(left, F.broadcast(right), list(on))
    if few_match:
        candidate_df, unmatched_df = KeyFilter(right.select(*on)).split(left)
        options = {"how": how, "nulls_equal": nulls_equal, "keys_like": keys_like}
        joined_df = lookup(candidate_df, right, on, spread_by=spread_by, **options)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    key_source = left if keys_like is None else keys_like
    skew_cols = [key for key in on if key in key_source.columns]
    hot_keys = (
        key_source.hot_keys(skew_cols)
        if isinstance(key_source, KeyProbe)
        else find_hot_keys(key_source, skew_cols)
    )
    if hot_keys is None:
        return join(left, right, list(on))
    # Hot keys are identified by hash, and equal numbers of different types hash differently.
    key_types = {key: left.schema[key].dataType for key in hot_keys.columns}
    if any(right.schema[key].dataType != dtype for key, dtype in key_types.items()):
        raise TypeError(
            f"Both sides of a lookup need the same types in {', '.join(key_types)}"
        )
    return join(
        hot_keys.scatter(left, spread_by), hot_keys.replicate(right), [*on, SALT]
    ).drop(SALT)


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Update matched rows and keep the rest, like SQL's ``UPDATE target SET ... FROM source``.

    The source is deduplicated by join key, keeping the greatest row in column order, so the join
    never duplicates target rows. Non-key source column names must not collide with the target's.
    """
    value_cols = [name for name in source.columns if name not in on]
    deduplicated_df = (
        source.groupBy(*on)
        .agg(F.max(F.struct(*value_cols, F.lit(True).alias("_matched"))).alias("_row"))
        .select(*on, "_row.*")
    )
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    joined_df = lookup(target, deduplicated_df, on, spread_by=spread_by)
    return joined_df.withColumns(updates).select(*target.columns)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    flags: tuple[str, str] = ("in_left", "in_right"),
) -> DataFrame:
    """Perform a full outer join, adding a 0/1 presence flag for each side.

    Spark cannot split a hot key in a full outer join, so this unions a left lookup with the
    unmatched right rows. Both inputs are read twice.
    """
    in_left, in_right = flags
    right = right.withColumn(in_right, F.lit(1))
    left_joined_df = lookup(
        left.withColumn(in_left, F.lit(1)), right, on, spread_by=spread_by
    )
    right_only_df = lookup(
        right, left.select(*on).distinct(), on, spread_by=right.columns, how="left_anti"
    )
    return left_joined_df.unionByName(
        right_only_df, allowMissingColumns=True
    ).withColumns({name: flag(F.col(name) == 1) for name in flags})

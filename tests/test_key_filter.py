"""Tests that key filters have no false negatives and drop most unmatched rows before a shuffle."""

import pytest
from pyspark.sql import functions as F

from placelight.operators.joins import null_safe_join, lookup
from placelight.operators.key_filter import KeyFilter, build_duplicate_key_filter
from tests.support import collect_sorted_rows


def test_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).select(F.col("id").cast("int"))
    passed_df, rejected_df = KeyFilter(keys_df).split(spark.range(20_000))
    passed_ids = {row.id for row in passed_df.collect()}
    assert passed_ids >= set(range(0, 20_000, 10))
    assert len(passed_ids) < 2_000 + 0.03 * 18_000
    assert rejected_df.count() == 20_000 - len(passed_ids)


def test_saturated_filter_keeps_all_keys_and_empty_filter_rejects_all(spark):
    df = spark.range(5_000)
    assert KeyFilter(df, max_blocks=2).keep(df).count() == 5_000
    assert build_duplicate_key_filter(df).split(df)[1].count() == 5_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltered_lookup_matches_null_safe_join(large_spark, how):
    key = F.nullif(F.col("id") % 100, F.lit(3)).alias("key")
    left = large_spark.range(300).select(key, "id")
    right = large_spark.range(0, 130, 3).select(key, F.col("id").alias("other"))
    actual_df = lookup(
        left,
        right,
        ["key"],
        spread_by=["id"],
        how=how,
        nulls_equal=True,
        few_match=True,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        null_safe_join(left, right, ["key"], how)
    )

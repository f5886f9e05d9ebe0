"""Test the generic operators against brute-force results, with one key in a third of the rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelight.operators import joins, ranking, skew
from placelight.operators.array_sums import sum_arrays
from placelight.operators.bounded import collect_at_most, create_local_dataframe
from placelight.operators.containment import containment_join
from placelight.operators.nearest import top_cosine_matches
from placelight.sources.scratch import materialize
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows

SKEWED_ROWS = [
    (n, 7 if n % 3 == 0 else None if n % 10 == 1 else n % 50, n % 11)
    for n in range(900)
]
SKEWED_SCHEMA = "id long, key long, value long"
LOOKUP_ROWS = [
    (7, "hot"),
    (7, "hot again"),
    (8, "cold"),
    (None, "nameless"),
    (99, "unused"),
]
LOOKUP_SCHEMA = "key long, name string"


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large_spark, how, nulls_equal):
    left = create_local_dataframe(large_spark, SKEWED_ROWS, SKEWED_SCHEMA)
    right = create_local_dataframe(large_spark, LOOKUP_ROWS, LOOKUP_SCHEMA)
    salted_df = joins.lookup(
        left, right, ["key"], spread_by=["id"], how=how, nulls_equal=nulls_equal
    )
    join_condition = (
        left.key.eqNullSafe(right.key) if nulls_equal else left.key == right.key
    )
    unsalted_df = left.join(right, join_condition, how).drop(right.key)
    assert skew.SALT in physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        unsalted_df.select(*salted_df.columns)
    )


def test_broadcast_requires_known_size(spark):
    right = spark.createDataFrame(
        spark.sparkContext.parallelize(LOOKUP_ROWS, 1), LOOKUP_SCHEMA
    )
    assert not joins.can_broadcast(right)
    assert joins.can_broadcast(materialize(right, "names"))


def test_lookup_rejects_mismatched_join_key_types(large_spark):
    left = create_local_dataframe(large_spark, SKEWED_ROWS, SKEWED_SCHEMA)
    right = create_local_dataframe(large_spark, LOOKUP_ROWS, "key int, name string")
    with pytest.raises(TypeError, match="same types"):
        joins.lookup(left, right, ["key"], spread_by=["id"])


def test_salting_distributes_hot_key_evenly(large_spark):
    df = large_spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    hot_keys = skew.find_hot_keys(df, ["key"])
    bucket_counts_df = hot_keys.scatter(df, ["id"]).groupBy("key", skew.SALT).count()
    assert len(hot_keys.slices) == 1
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 600


def test_find_hot_keys_accepts_preaggregated_counts(spark):
    counts = [(key, 1000 if key == 5 else 1) for key in range(500)]
    hot_keys = skew.find_hot_keys(
        create_local_dataframe(spark, counts, f"key int, {skew.ROW_COUNT} long"),
        ["key"],
    )
    assert len(hot_keys.slices) == 1


def test_cluster_by_skips_skewed_columns(large_spark):
    df = create_local_dataframe(large_spark, SKEWED_ROWS, SKEWED_SCHEMA)
    assert skew.cluster_by(df, ["key"], skew.find_hot_keys(df, ["key"])) is df
    assert skew.cluster_by(df, ["value"], skew.find_hot_keys(df, ["value"])) is not df


def test_repeat_rows_distributes_output_across_partitions(spark):
    counts = [
        ("none", 0),
        ("unknown", None),
        (None, 1),
        ("full", 10),
        ("over", 11),
        ("hot", 2000),
    ]
    counts_df = create_local_dataframe(spark, counts, "name string, n int").coalesce(1)
    repeated_df = skew.repeat_rows(counts_df, "n", "copy", slice_rows=10)
    expected = [
        (name, copy_index) for name, count in counts for copy_index in range(count or 0)
    ]
    assert_same_rows(repeated_df.collect(), expected)
    partition_counts_df = (
        repeated_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 500


def test_update_from_does_not_duplicate_rows(any_spark):
    target_df = create_local_dataframe(any_spark, SKEWED_ROWS, SKEWED_SCHEMA)
    source_df = create_local_dataframe(any_spark, LOOKUP_ROWS, LOOKUP_SCHEMA)
    assignments = {"value": F.length("name")}
    updated_df = joins.update_from(
        target_df, source_df, ["key"], assignments, spread_by=["id"]
    )
    new_values = {7: len("hot again"), 8: len("cold")}
    expected = [
        (n, key, new_values.get(key, old_value)) for n, key, old_value in SKEWED_ROWS
    ]
    assert sorted(collect_sorted_rows(updated_df)) == expected


def test_reconcile_matches_full_outer_join(any_spark):
    left = create_local_dataframe(any_spark, SKEWED_ROWS, SKEWED_SCHEMA)
    right = create_local_dataframe(any_spark, LOOKUP_ROWS, LOOKUP_SCHEMA)
    reconciled_df = joins.reconcile(left, right, ["key"], spread_by=["id"])
    flags = {
        "in_left": F.isnotnull("id").cast("int"),
        "in_right": F.isnotnull("name").cast("int"),
    }
    expected_df = left.join(right, "key", "full").withColumns(flags)
    assert collect_sorted_rows(reconciled_df) == collect_sorted_rows(
        expected_df.select(*reconciled_df.columns)
    )


def test_containment_join_matches_brute_force_substring_search(any_spark):
    rng = random.Random(3)
    source_text = "".join(rng.choices("ab%é😀", k=120)) + "a" * 50

    def generate_substring_rows(count):
        starts = [rng.randrange(len(source_text)) for _ in range(count)]
        texts = [source_text[start : start + rng.randrange(60)] for start in starts]
        return [(rng.choice([1, 1, 2, None]), text) for text in texts]

    left_rows, right_rows = [
        *generate_substring_rows(150),
        (1, None),
    ], generate_substring_rows(150)
    right_rows += left_rows[:10]
    expected = {
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key is not None
        and min(len(a or ""), len(b)) >= 4
        and (a in b or b in a)
    }
    left = create_local_dataframe(any_spark, left_rows, "key int, a string")
    right = create_local_dataframe(any_spark, right_rows, "key int, b string")
    assert sorted(
        collect_sorted_rows(containment_join(left, right, "key", "a", "b", 4))
    ) == sorted(expected)


def test_rank_within_leaves_gaps_after_ties(any_spark):
    df = create_local_dataframe(any_spark, SKEWED_ROWS, SKEWED_SCHEMA)
    ranked_df = ranking.rank_within(df, ["key"], "value", "rank", spread_by=["id"])
    expected = [
        (*row, 1 + sum(k == row[1] and v > row[2] for _, k, v in SKEWED_ROWS))
        for row in SKEWED_ROWS
    ]
    assert sorted(collect_sorted_rows(ranked_df)) == expected


def test_filter_group_extremes_keeps_ties(any_spark):
    df = create_local_dataframe(any_spark, SKEWED_ROWS, SKEWED_SCHEMA)
    filtered_df = ranking.filter_group_extremes(
        df, ["key"], "value", F.max, spread_by=["id"]
    )
    expected = [
        row
        for row in SKEWED_ROWS
        if row[2] == max(v for _, k, v in SKEWED_ROWS if k == row[1])
    ]
    assert sorted(collect_sorted_rows(filtered_df)) == expected


def test_top_k_per_group(spark):
    df = create_local_dataframe(spark, SKEWED_ROWS, SKEWED_SCHEMA)
    expected = []
    for key in {row[1] for row in SKEWED_ROWS}:
        group = sorted(
            (row for row in SKEWED_ROWS if row[1] == key),
            key=lambda row: (-row[2], row[0]),
        )
        expected += [(*row, rank) for rank, row in enumerate(group[:15], 1)]
    top_k_df = ranking.top_k(df, [F.desc("value"), "id"], 15, "place", by=["key"])
    assert sorted(collect_sorted_rows(top_k_df)) == sorted(expected)


def test_global_row_number_avoids_single_partition(large_spark):
    numbered_df = ranking.with_global_row_number(
        large_spark.range(5000), [F.desc("id")], "place"
    )
    assert "SinglePartition" not in physical_plan(numbered_df)
    assert sorted(collect_sorted_rows(numbered_df)) == [
        (n, 4999 - n) for n in range(5000)
    ]


@pytest.mark.parametrize("size", [25, 5000])
def test_deterministic_sample_selects_lowest_hashes(spark, size):
    expected_ids = sorted(
        range(3000), key=lambda n: hashlib.md5(f"9:{n}".encode()).hexdigest()
    )[:size]
    sample_df = ranking.deterministic_sample(spark.range(3000), "id", size, 9, "draw")
    assert sorted(collect_sorted_rows(sample_df.select("draw", "id"))) == list(
        enumerate(expected_ids, 1)
    )


def test_sum_arrays_aggregates_all_batches(spark):
    def compute_partial_sums(batch):
        ids = batch["id"].to_numpy()
        return [np.bincount(ids % 42, minlength=42).reshape(6, 7), ids.sum()]

    counts, total = sum_arrays(
        spark.range(0, 42_000, 1, 3), compute_partial_sums, [(6, 7), ()]
    )
    assert (counts == 1000).all()
    assert total == sum(range(42_000))


@pytest.mark.parametrize("queries_per_pass", [2, 100])
def test_top_cosine_matches_equal_brute_force_ranking(spark, queries_per_pass):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(25_000, 3))
    queries = rng.normal(size=(3, 3))
    vectors[::3], vectors[1], queries[2] = queries[0], 0, 0
    vectors_df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )
    queries_df = create_local_dataframe(
        spark, list(enumerate(queries.tolist())), "query int, vector array<double>"
    )
    options = {"key": "id", "query_key": "query", "queries_per_pass": queries_per_pass}
    matches_df = top_cosine_matches(
        vectors_df.repartition(2), queries_df, 20, **options
    )
    expected = []
    for query_id, query in enumerate(queries):
        norm_products = np.maximum(
            np.linalg.norm(vectors, axis=1) * np.linalg.norm(query), 1e-300
        )
        ranked_ids = np.argsort(
            -(vectors @ query / norm_products).round(9), kind="stable"
        )
        expected += [
            (query_id, rank, vector_id)
            for rank, vector_id in enumerate(ranked_ids[:20], 1)
        ]
    assert (
        sorted(collect_sorted_rows(matches_df.select("query", "match_rank", "id")))
        == expected
    )


def test_collect_at_most_raises_when_limit_exceeded(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")

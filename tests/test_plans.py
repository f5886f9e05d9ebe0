"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest

from placelight.operators import joins, skew
from placelight.queries.catalog import QUERIES
from placelight.queries.common import build_scoring_graph
from placelight.session import session_settings
from placelight.sources.scratch import ScratchFolder
from tests.support import physical_plan


@pytest.mark.parametrize(
    "name", ["slot_scores", "top_source_summary", "review_bag_of_words"]
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    large_spark, small_tables, name
):
    plan = physical_plan(QUERIES[name](large_spark, small_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_scoring_shuffles_results_once(spark, small_tables):
    plan = physical_plan(QUERIES["search_totals"](spark, small_tables))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert sum("term#" in keys or "result_id#" in keys for keys in shuffle_keys) == 1


def test_scoring_without_broadcasts_scans_and_shuffles_results_three_times(
    spark, medium_tables, monkeypatch
):
    plans = []

    def with_plan_capture(func, df_arg_index):
        def wrapper(*args):
            plans.append(physical_plan(args[df_arg_index]))
            return func(*args)

        return wrapper

    monkeypatch.setattr(
        ScratchFolder, "store", with_plan_capture(ScratchFolder.store, 1)
    )
    for module in (joins, skew):
        monkeypatch.setattr(
            module, "find_hot_keys", with_plan_capture(module.find_hot_keys, 0)
        )
    settings = {
        "spark.sql.maxMetadataStringLength": "1000",
        # The weight tables fit under this threshold; locations, listings and ratings do not.
        "spark.sql.autoBroadcastJoinThreshold": "12kb",
        skew.MIN_BYTES_SETTING: "0",
        skew.SAMPLE_SETTING: "1.0",
    }
    with session_settings(spark, settings):
        scores_df = build_scoring_graph(spark, medium_tables).search_scores
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            final_plan = physical_plan(scores_df)

    assert (
        sum(plan.count("search_results.parquet") for plan in [*plans, final_plan]) == 3
    )
    shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\((?:coalesce\()?(\w+)#", final_plan
    )
    # Results are shuffled by site, which also deduplicates them, and by search for the rollups.
    result_keys = ("search_term_type", "tenant_id", "industry", "site_slice")
    result_shuffle_keys = [key for key in shuffle_keys if key in result_keys]
    assert result_shuffle_keys == ["search_term_type", "site_slice"]
    url_shuffle_plan = final_plan[
        final_plan.index("Exchange hashpartitioning(url#") :
    ].split("Exchange")[1]
    assert re.search(r"Filter .*AND lacks_stars", url_shuffle_plan)


@pytest.mark.parametrize(
    "name", ["result_cleanup", "result_urls", "term_volumes", "review_tokens"]
)
def test_deduplication_avoids_sort(spark, small_tables, name):
    assert "Sort" not in physical_plan(QUERIES[name](spark, small_tables))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    candidates_plan = physical_plan(
        QUERIES["review_candidates"](spark, small_tables), "formatted"
    )
    assert "EqualTo(industry,health-care-physicians)" in candidates_plan
    urls_plan = physical_plan(QUERIES["result_urls"](spark, small_tables), "formatted")
    assert "ReadSchema: struct<result_id:bigint,url:string>" in urls_plan


@pytest.mark.parametrize(
    "name", ["review_tokens", "token_frequency", "approx_frequent_tokens"]
)
def test_reviews_are_tokenized_once(spark, small_tables, name):
    assert (
        physical_plan(QUERIES[name](spark, small_tables), "formatted").count("split(")
        == 1
    )

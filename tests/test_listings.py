"""Tests for listing matching at locations with many listings, and approximate crawl reports."""

import numpy as np
import pytest

from placelight.listings import results
from placelight.listings.matching import ListingMatcher
from placelight.queries import results as queries
from placelight.queries.common import build_scoring_graph
from placelight.queries.definitions import load_sql_definition
from tests.support import assert_matches_definition, run_sql


@pytest.mark.parametrize("session, max_inline", [("spark", 0), ("large_spark", 5)])
def test_locations_over_inline_limit_match_sql_definition(
    request, odd_tables, session, max_inline
):
    graph = build_scoring_graph(request.getfixturevalue(session), odd_tables)
    raw_df = graph.table("search_results")
    matcher = ListingMatcher(
        graph.table("location_urls"), graph.sites, raw_df, max_inline
    )
    cleaned_df = results.clean_results(results.deduplicate_results(raw_df))
    with_site_df = results.with_site(cleaned_df, matcher.sites, graph.settings)
    matched_df = matcher.match(with_site_df)
    actual_df = matched_df.select(
        "result_id", "n_matches", "src", "is_comp", "is_my_src"
    )
    assert any("crowded_matches" in file for file in actual_df.inputFiles())
    assert_matches_definition(actual_df, odd_tables, "known_url_match")


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approximate_quartiles_are_within_one_percent(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    for row in queries.approx_result_profile(spark, data_dir).collect():
        column = run_sql(data_dir, f"SELECT {row.column_name} FROM search_results")[1]
        values = np.array([value for (value,) in column if value is not None])
        expected = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert row[1:6] == pytest.approx(expected)
        for prob, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (
                (values < estimate).mean() - 0.01
                <= prob
                <= (values <= estimate).mean() + 0.01
            )


def test_empty_table_has_empty_profile(spark, empty_tables):
    rows = queries.approx_result_profile(spark, empty_tables).collect()
    assert [row[1:] for row in rows] == [(0, *[None] * 7)] * 5


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_domain_reach_is_within_five_percent(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT domain, min(result_rank) FILTER (result_rank > 0),
            count(DISTINCT tenant_id || '_' || location_code), count(DISTINCT term)
        FROM search_results JOIN ({load_sql_definition("result_urls")}) USING (result_id)
        WHERE domain IS NOT NULL GROUP BY domain
    """
    expected = {domain: stats for domain, *stats in run_sql(data_dir, exact_sql)[1]}
    actual = {
        domain: stats
        for domain, *stats in queries.approx_domain_reach(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for domain, (best_rank, *counts) in expected.items():
        assert actual[domain][0] == best_rank
        assert actual[domain][1:] == pytest.approx(counts, rel=0.05)

"""Tests for shuffles and storage when tables are too large to broadcast."""

import re
import shutil
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placelight.listings.locations import SiteSlices
from placelight.listings.results import prefilter_by_site_source
from placelight.operators.bounded import create_local_dataframe
from placelight.plans import score_updates
from placelight.plans.key_audit import find_key_problems
from placelight.plans.scoring_job import ScoringJob
from placelight.queries import warehouse
from placelight.queries.common import build_scoring_graph
from placelight.scoring.top_sources import get_best_ranked_results, source_hits
from placelight.settings import DEFAULT_SETTINGS
from placelight.sources.scratch import RunFolder, materialize
from placelight.sources.warehouse import Warehouse, snapshot
from placelight.streaming.results import ResultIngest
from tests.support import assert_matches_definition, physical_plan, write_table

CRAWLS, FILLERS = 24, 4000


@pytest.fixture(scope="module")
def crawled(odd_tables, tmp_path_factory) -> str:
    """Edge-case tables with searches repeated across dates to avoid skew, plus unrelated results."""
    data_dir = tmp_path_factory.mktemp("crawled")
    shutil.copytree(odd_tables, data_dir, dirs_exist_ok=True)
    base_rows = pq.read_table(data_dir / "search_results.parquet").to_pylist()
    index_by_id = {
        key: index for index, key in enumerate({row["result_id"] for row in base_rows})
    }
    rows = [
        row
        | {
            "result_id": index_by_id[row["result_id"]] * CRAWLS + day,
            "search_date": row["search_date"] and row["search_date"] + timedelta(day),
        }
        for day in range(CRAWLS)
        for row in base_rows
    ]
    for n in range(FILLERS):
        search = {
            "tenant_id": -5,
            "location_code": [None, "", "x"][n % 3],
            "term": f"t{n % 200}",
        }
        result = {
            "result_id": -1 - n,
            "result_rank": 1,
            "url": f"https://other{n}.example/",
        }
        rows.append(search | result | {"loaded_at": base_rows[0]["loaded_at"]})
    write_table(data_dir, "search_results", rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def graph(large_spark, crawled):
    return build_scoring_graph(large_spark, crawled, "sites", "searches")


@pytest.fixture
def moved_to_sites(monkeypatch) -> list:
    """Capture the result DataFrames that are repartitioned by site during a test."""
    shuffled_dfs = []
    original_partition = SiteSlices.partition

    def spy_partition(partitioner, results, together):
        shuffled_dfs.append(results)
        return original_partition(partitioner, results, together)

    monkeypatch.setattr(SiteSlices, "partition", spy_partition)
    return shuffled_dfs


def get_result_shuffle_keys(df) -> list[str]:
    """Return the first partition key of each exchange that could shuffle full result rows."""
    keys = re.findall(
        r"- Exchange hashpartitioning\((?:coalesce\()?(\w+)#", physical_plan(df)
    )
    result_keys = ("result_id", "search_term_type", "tenant_id", "site_slice")
    return [key for key in keys if key in result_keys]


def get_compression_codecs(data_dir: Path) -> set[str]:
    footers = (pq.read_metadata(file) for file in data_dir.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_wide_table_shuffles_results_once(graph):
    assert get_result_shuffle_keys(graph.enriched) == ["site_slice"]


def test_checkpointed_stages_use_zstd(spark):
    run_folder = RunFolder(spark, uuid.uuid4())
    try:
        assert get_compression_codecs(
            Path(run_folder.store(spark.range(10), "numbers"))
        ) == {"ZSTD"}
    finally:
        run_folder.discard()


def test_snapshots_and_published_tables_use_zstd(spark, odd_tables, tmp_path):
    source = Warehouse(spark, odd_tables)
    job = ScoringJob(source, str(tmp_path))
    snapshot(source, job.snapshots.root, ["tenants"])
    job.published.publish("numbers", spark.range(10))
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_incremental_upsert_looks_up_locations_per_search(
    large_spark, crawled, monkeypatch
):
    lookup_columns = []
    original_lookup = score_updates.lookup

    def spy_lookup(left, right, on, **kwargs):
        if "location_code" in on:
            lookup_columns.append(left.columns)
        return original_lookup(left, right, on, **kwargs)

    monkeypatch.setattr(score_updates, "lookup", spy_lookup)
    scores = warehouse.incremental_score_upsert(large_spark, crawled)
    assert lookup_columns == [
        ["tenant_id", "location_code", "search_term_type", "term", "search_date"]
    ]
    assert_matches_definition(scores, crawled, "incremental_score_upsert")


def test_results_without_top_source_are_filtered_before_join(graph):
    enriched_df = materialize(graph.enriched, "enriched")
    plan = physical_plan(
        source_hits(graph.leading_sources, enriched_df, graph.site_sizes)
    )
    shuffle_input = plan[plan.index("Exchange hashpartitioning(location_id#") :].split(
        "Exchange"
    )[1]
    assert re.search("Filter .*_word_0", shuffle_input)


def test_suggestions_shuffle_only_best_search_results(graph, crawled, moved_to_sites):
    assert_matches_definition(graph.source_suggestions, crawled, "source_suggestions")
    (shuffled_df,) = moved_to_sites
    assert shuffled_df.filter("result_id < 0").count() < FILLERS / 10


def test_slots_shuffle_results_once(graph, crawled):
    assert get_result_shuffle_keys(graph.found_slots) == ["site_slice"]
    assert "_word_0" in physical_plan(graph.shown_urls)
    assert_matches_definition(graph.slot_union, crawled, "slot_union")


def test_audit_prefilters_by_key_before_comparing_full_rows(large_spark, crawled):
    findings = find_key_problems(Warehouse(large_spark, crawled).read)
    for check in ("result_repeats", "result_no_location", "rank_no_weight"):
        assert re.search("Filter .*_word_0", physical_plan(findings[check].rows))
    audit = warehouse.source_key_audit(large_spark, crawled)
    assert_matches_definition(audit, crawled, "source_key_audit")


def test_top_sources_shuffle_only_results_with_source(
    large_spark, crawled, moved_to_sites
):
    actual_df = build_scoring_graph(
        large_spark, crawled, "sites", "source_hits"
    ).top_source_results
    assert_matches_definition(actual_df, crawled, "top_source_results")
    (shuffled_df,) = moved_to_sites
    assert shuffled_df.filter("result_id < 0").count() < FILLERS / 10


def test_hits_are_deduplicated_without_extra_shuffle(graph, crawled):
    assert get_result_shuffle_keys(graph.source_hits) == ["site_slice"]
    hits = materialize(graph.source_hits, "hits")
    best_df = get_best_ranked_results(
        graph.leading_sources, graph.location_terms, hits, graph.site_sizes
    )
    assert_matches_definition(best_df, crawled, "top_source_best_results")


def test_best_results_and_unmatched_sources_scan_hits_once(graph, crawled):
    hits = materialize(graph.source_hits, "hits")
    best_df = get_best_ranked_results(
        graph.leading_sources, graph.location_terms, hits, graph.site_sizes
    )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*result_rank#", physical_plan(best_df)))
        == 1
    )
    assert "WindowGroupLimit" in physical_plan(best_df)
    assert_matches_definition(best_df, crawled, "top_source_best_results")


def test_skewed_term_ties_are_not_ranked_in_single_task(large_spark):
    source = ["1L AS location_id", "'SITE' AS source_code"]
    term = ["'name' AS search_term_type", "'dentist' AS term"]
    listing = [
        "'a' AS db_url",
        "1 AS src_rank",
        "2 AS num_display_ratings",
        "3D AS overall_rating",
    ]
    result = ["id AS result_id", "int(id % 2) AS result_rank", "0 AS is_my_src"]
    text_columns = [
        f"'' AS {name}" for name in ("serp_url", "rating", "review_link_text")
    ]
    hits = large_spark.range(400).selectExpr(*source, *term, *result, *text_columns)
    top_sources = large_spark.range(1).selectExpr(*source, *listing)
    terms = large_spark.range(1).selectExpr(source[0], *term)
    best_df = get_best_ranked_results(top_sources, terms, hits, hits)
    assert "Window" not in physical_plan(best_df)
    assert sorted(row.result_id for row in best_df.collect()) == list(range(0, 400, 2))


def test_prefilter_drops_results_from_unrequested_source_domains(spark):
    rows = [
        (1, "a", "first", False),
        (2, "a", "second", False),
        (3, "a", "shared", False),
        (4, "a", "second", True),
        (5, "b", "second", True),
        (6, "b", "second", False),
        (7, "c", "second", False),
    ]
    raw_df = create_local_dataframe(
        spark,
        [
            (key, 1, code, f"https://{name}.example/", has_map, None)
            for key, code, name, has_map in rows
        ],
        "result_id long, tenant_id long, location_code string, url string, has_map boolean,"
        " map_link string",
    )
    domain_sources = [
        ("first", "ONE"),
        ("second", "TWO"),
        ("shared", "ONE"),
        ("shared", "TWO"),
    ]
    domains = [(f"{name}.example", source) for name, source in domain_sources]
    weights = create_local_dataframe(spark, domains, "domain string, dom_src string")
    sources = [(1, "a", "ONE"), (1, "b", DEFAULT_SETTINGS.map_source), (1, "c", "")]
    site_sources = create_local_dataframe(
        spark, sources, "tenant_id long, location_code string, source_code string"
    )
    filtered_df = prefilter_by_site_source(
        raw_df, weights, site_sources, DEFAULT_SETTINGS
    )
    assert sorted(row.result_id for row in filtered_df.collect()) == [1, 3, 5, 7]


def test_enriched_results_are_shuffled_once(graph, crawled):
    assert get_result_shuffle_keys(graph.enriched_results) == ["site_slice"]
    assert_matches_definition(graph.enriched_results, crawled, "enriched_results")


def test_stream_compares_full_rows_only_for_duplicate_ids(spark, tmp_path, monkeypatch):
    df_class = type(spark.range(0))
    input_counts = []
    original_distinct = df_class.distinct

    def spy_distinct(df):
        if "url" in df.columns:
            input_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(df_class, "distinct", spy_distinct)
    job = ResultIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    for part, ids in enumerate([[*range(1000), 5, 5], [*range(1000, 2000), 7, 1500]]):
        rows = ({"result_id": result_id} for result_id in ids)
        write_table(tmp_path / "inbox", "search_results", rows, file=f"part-{part}")
        job.catch_up()
    assert sorted(row.result_id for row in job.ledger().collect()) == list(range(2000))
    assert len(input_counts) == 2 and max(input_counts) < 50

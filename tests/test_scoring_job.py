"""Test the end-to-end scoring job, resuming a run, and incremental updates to stored scores."""

import re
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placelight.plans.run_log import RunLog
from placelight.plans.scoring_job import PUBLISHED_TABLES, ScoringJob
from placelight.queries import scores, warehouse
from placelight.queries.definitions import load_sql_definition
from placelight.sources.warehouse import SchemaMismatchError, Warehouse
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_table,
)


def list_data_files(directory: Path) -> set[Path]:
    return {file.relative_to(directory) for file in directory.rglob("part-*")}


def list_intermediate_stages(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("placelight-stages/*"))


def test_interrupted_run_resumes_without_recomputing_stages(
    large_spark, odd_tables, tmp_path, caplog
):
    caplog.set_level("INFO", "placelight")
    source = Warehouse(large_spark, odd_tables)
    ScoringJob(source, str(tmp_path)).run(stop_after="slot_scores")
    completed_files = list_data_files(tmp_path)
    intermediate_stages = list_intermediate_stages(large_spark)
    # Simulate a truncated Parquet file left behind by a crash.
    (tmp_path / "domain_scores.parquet").mkdir()
    (tmp_path / "domain_scores.parquet" / "part-0.parquet").write_text("PAR1")

    job = ScoringJob(source, str(tmp_path))
    job.run()

    computed_stages = re.findall(r"Finished stage (\w+)", caplog.text)
    assert len(computed_stages) == len(set(computed_stages))
    assert completed_files < list_data_files(tmp_path)
    assert intermediate_stages and not list_intermediate_stages(large_spark)
    assert set(job.published.names()) == set(PUBLISHED_TABLES)
    for name in PUBLISHED_TABLES:
        assert_matches_definition(job.published.read(name), odd_tables, name)
    homepage_scores = pq.read_table(tmp_path / "homepage_suggestions.parquet")[
        "max_hp_score"
    ].to_pylist()
    assert homepage_scores == sorted(homepage_scores, reverse=True)


def test_rerun_after_completion_overwrites_all_tables(
    spark, small_tables, empty_tables, tmp_path
):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    mirror = Warehouse(spark, str(tmp_path / "mirror"), "orc")
    for data_dir, has_rows in ((small_tables, True), (empty_tables, False)):
        shutil.copytree(
            data_dir, source_dir, dirs_exist_ok=True, copy_function=shutil.copyfile
        )
        job = ScoringJob(Warehouse(spark, str(source_dir)), output_dir, mirror=mirror)
        job.run()
        sizes = job.table_sizes().collect()
        assert [size.table_name for size in sizes] == list(PUBLISHED_TABLES)
        assert any(size.row_count for size in sizes) == has_rows
        assert_matches_definition(job.summary(), data_dir, "search_scoring_job")
        assert_matches_definition(
            mirror.read("search_scores"), data_dir, "search_scores"
        )


def test_source_schema_mismatch_publishes_nothing(spark, empty_tables, tmp_path):
    source = Warehouse(spark, str(shutil.copytree(empty_tables, tmp_path / "source")))
    write_table(Path(source.root), "tenants", [], file="bad_domains")
    with pytest.raises(SchemaMismatchError, match="bad_domains"):
        ScoringJob(source, str(tmp_path / "output")).run()
    assert not list_data_files(tmp_path / "output")


def test_job_does_not_overwrite_source_snapshots(spark, odd_tables, tmp_path):
    snapshot_dir = shutil.copytree(odd_tables, tmp_path / "snapshots")
    original_contents = {file: file.read_bytes() for file in snapshot_dir.iterdir()}
    with pytest.raises(ValueError, match="overwrite their own sources"):
        ScoringJob(Warehouse(spark, str(snapshot_dir)), str(tmp_path)).run()
    assert {
        file: file.read_bytes() for file in tmp_path.rglob("*.*")
    } == original_contents


def test_run_id_changes_with_source_but_not_password(spark, tmp_path):
    def get_run_id(host: str, password: str):
        # Dummy connection details.
        options = {"url": f"jdbc:example://{host}/db", "password": password}
        source = Warehouse(spark, "crawl", "jdbc", options)
        return RunLog(spark, str(tmp_path), source.fingerprint()).run_id

    assert (
        get_run_id("east", "made-up")
        == get_run_id("east", "renewed")
        != get_run_id("west", "renewed")
    )
    assert not any(
        "east" in file.read_text() for file in tmp_path.rglob("parameters.txt")
    )


def test_search_scores_match_manual_calculation(spark, empty_tables, tmp_path):
    data_dir = shutil.copytree(empty_tables, tmp_path / "tables")
    site = {"tenant_id": 1, "location_code": "HQ"}
    listing_url = "https://rater.example/biz/1"
    results = [
        {"result_rank": 1, "url": "https://www.home.example/", "indent_count": 6},
        {
            "result_rank": 2,
            "url": listing_url,
            "rating": "0.9",
            "review_link_text": "30",
        },
        {"result_rank": 3, "url": "https://gripes.example/home"},
    ]
    search = site | {"term": "home", "loaded_at": datetime(2024, 1, 1)}
    location = {"location_id": 5}
    market = {"country": "US", "industry": "care"}
    tables = {
        "search_results": [
            search | row | {"result_id": n} for n, row in enumerate(results * 2)
        ],
        "locations": [
            site | location | market | {"web": "home.example", "rep_score": 0.4}
        ],
        "tenants": [{"tenant_id": 1, "industry": "care"}],
        "location_urls": [
            location | {"source_code": "R", "url": listing_url, "is_competitor": "F"}
        ],
        "source_weights": [market | {"source_code": "R", "weight": 0.25}],
        "position_weights": [
            {"result_rank": n, "pos_parameter": 4 / 2**n} for n in (1, 2, 3)
        ],
        "bad_domains": [{"domain_name": "gripes.example", "bad_value": -2.0}],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)

    [actual] = scores.search_scores(spark, str(data_dir)).collect()

    # The homepage scores 1 as a base, 2.5 + 1 with its sitelinks, and 0.2 for its domain.
    homepage_score = 1 + (2.5 + 1) + 0.2
    review_site_score = 1 * 0.5
    bad_domain_score = 0.75 * -2 * 0.25
    assert actual.tot_score == pytest.approx(
        homepage_score + review_site_score + bad_domain_score
    )
    assert actual.tot_abs_score == pytest.approx(
        homepage_score + review_site_score - bad_domain_score
    )
    assert (actual.num_results, actual.serp_score, actual.serp_score_gp) == (
        3,
        610,
        600,
    )
    assert (actual.new_rep_score, actual.score_change) == (pytest.approx(410.5), 10)


def test_incremental_upsert_handles_late_data_and_is_idempotent(
    spark, small_tables, tmp_path
):
    data_dir = shutil.copytree(
        small_tables, tmp_path / "tables", copy_function=shutil.copyfile
    )
    results = pq.read_table(data_dir / "search_results.parquet").to_pylist()
    # The last load adds late-arriving rows to old searches, timestamped before rows already applied.
    on_time_rows = [row for row in results if row["result_id"] % 50]
    initial_rows = [
        row for row in on_time_rows if row["loaded_at"] < datetime(2024, 2, 20)
    ]

    def upsert():
        return warehouse.incremental_score_upsert(
            spark, str(data_dir), str(tmp_path / "output")
        )

    for source_rows in (initial_rows, on_time_rows, results):
        write_table(data_dir, "search_results", source_rows)
        scores_df = upsert()
        sql = f"SELECT {', '.join(scores_df.columns[:-1])} FROM ({load_sql_definition('search_scores')})"
        assert_same_rows(
            scores_df.drop("change_kind").collect(), run_sql(data_dir, sql)[1]
        )
    assert collect_sorted_rows(upsert()) == collect_sorted_rows(scores_df)


def test_blended_score_merge_is_applied_once_per_date(spark, small_tables, tmp_path):
    first_run_df, rerun_df, next_month_df = (
        warehouse.blended_score_merge(
            spark, small_tables, str(tmp_path), date(2024, month, 1)
        )
        for month in (4, 4, 5)
    )
    stored_scores = collect_sorted_rows(first_run_df.select("location_id", "rep_score"))
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(first_run_df)
    assert (
        collect_sorted_rows(next_month_df.select("location_id", "old_score"))
        == stored_scores
    )


def test_audit_counts_match_quarantined_rows(spark, odd_tables, tmp_path):
    counts = dict(
        warehouse.source_key_audit(spark, odd_tables, str(tmp_path)).collect()
    )
    orphan_rows = Warehouse(spark, str(tmp_path)).read("location_no_tenant").collect()
    assert {table_dir.stem for table_dir in tmp_path.iterdir()} == set(counts)
    assert len(orphan_rows) == counts["location_no_tenant"]
    assert {row.tenant_id for row in orphan_rows} == {9, None}

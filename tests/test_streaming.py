"""Test that streaming matches batch output regardless of order, batching, restarts and replays."""

import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placelight.sources.warehouse import Warehouse
from placelight.streaming.job import CheckpointMismatchError
from placelight.streaming.ratings import CurrentRatings
from placelight.streaming.results import (
    DailyPageSummary,
    ResultIngest,
    WeeklyDomainRanks,
)
from placelight.streaming.reviews import TopReviewMatches
from tests.support import assert_matches_definition, write_table

# SQL definition name -> (job class, function deriving its first argument from the warehouse).
JOBS = {
    "stream_result_ingest": (ResultIngest, lambda warehouse: warehouse.spark),
    "stream_rating_summary_upsert": (CurrentRatings, lambda warehouse: warehouse.spark),
    "stream_weekly_domain_ranks": (
        WeeklyDomainRanks,
        lambda warehouse: warehouse.spark,
    ),
    "stream_page_summary": (DailyPageSummary, lambda warehouse: warehouse),
    "stream_review_matches": (
        TopReviewMatches,
        lambda warehouse: warehouse.read("labelled_reviews"),
    ),
}
LEDGER_COLUMNS = (
    "result_id destination reason search_date domain rating_num reviews_num".split()
)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_after_crash_before_commit(
    spark, odd_tables, tmp_path, name
):
    job_class, get_first_arg = JOBS[name]
    input_dir = tmp_path / "inbox"
    job_args = (
        get_first_arg(Warehouse(spark, odd_tables)),
        str(input_dir),
        str(tmp_path / "output"),
    )
    rows = pq.read_table(
        Path(odd_tables) / f"{job_class.source_table}.parquet"
    ).to_pylist()
    random.Random(1).shuffle(rows)

    class CrashingJob(job_class):
        def write(self, batch_df, batch_id):
            super().write(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("crash before the checkpoint is committed")

    for part in range(2):
        write_table(
            input_dir, job_class.source_table, rows[part::3], file=f"part-{part}"
        )
    with pytest.raises(StreamingQueryException, match="crash before"):
        CrashingJob(*job_args, files_per_batch=1).catch_up()

    write_table(input_dir, job_class.source_table, rows[2::3], file="part-2")
    job = job_class(*job_args)
    job.catch_up()

    assert job.table.version() == 2
    actual_df = (
        job.ledger().select(*LEDGER_COLUMNS)
        if job_class is ResultIngest
        else job.read()
    )
    assert_matches_definition(actual_df, odd_tables, name)


@pytest.mark.parametrize("lost", ["_checkpoints", "current_ratings"])
def test_restart_fails_when_table_or_checkpoint_is_missing(spark, tmp_path, lost):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_table(
        input_dir, "rating_summaries", [{"summary_id": 1, "url": "rater.example/1"}]
    )
    CurrentRatings(spark, str(input_dir), str(output_dir)).catch_up()
    [remaining_dir] = {"_checkpoints", "current_ratings"} - {lost}
    shutil.copytree(output_dir / remaining_dir, tmp_path / "restored" / remaining_dir)
    with pytest.raises(CheckpointMismatchError):
        CurrentRatings(spark, str(input_dir), str(tmp_path / "restored")).catch_up()


def test_deduplicates_skewed_ids_across_batches_and_restart(spark, tmp_path):
    def make_result(result_id: int) -> dict:
        site_fields = {"tenant_id": 1, "location_code": "HQ", "url": "rater.example"}
        date_fields = {
            "search_date": date(2024, 1, 1 + result_id % 3),
            "loaded_at": datetime(2024, 1, 1),
        }
        return (
            {"result_id": result_id, "result_rank": result_id}
            | site_fields
            | date_fields
        )

    class CrashingJob(WeeklyDomainRanks):
        def write_unseen(self, results_df, batch_id):
            if batch_id == 16:
                raise RuntimeError("crash after the ids are noted")
            super().write_unseen(results_df, batch_id)

    for batch in range(18):
        result_ids = [0] * 10 + list(range(10 * batch, 10 * batch + 20))
        write_table(
            tmp_path / "inbox",
            "search_results",
            map(make_result, result_ids),
            file=f"part-{batch}",
        )
    job_args = spark, str(tmp_path / "inbox"), str(tmp_path / "output")
    with pytest.raises(StreamingQueryException, match="crash after"):
        CrashingJob(*job_args, files_per_batch=1).catch_up()
    job = WeeklyDomainRanks(*job_args, files_per_batch=1)
    job.catch_up()

    assert job.table.version() == 17
    assert [(row.ct, row.avg_rank) for row in job.read().collect()] == [(190, 94.5)]
    assert len({Path(file).parent for file in job.read().inputFiles()}) == 2


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = CurrentRatings(spark, str(input_dir), str(tmp_path / "output"))
    assert job.read().collect() == []
    query = job.start(every="100 milliseconds")
    try:
        write_table(
            tmp_path, "rating_summaries", [{"summary_id": 1, "url": "rater.example/1"}]
        )
        (tmp_path / "rating_summaries.parquet").rename(input_dir / "first.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(row.url, row.n_versions) for row in job.read().collect()] == [
        ("rater.example/1", 1)
    ]

"""Tests that results are unchanged when shuffle output is lost, as in an executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from placelight.llm import queries
from tests.support import assert_same_rows


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate worker loss during every other job, and skip the test if no stage was retried."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_jobs = set()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            jobs = {
                job for job in tracker.getActiveJobsIds() if job % 2
            } - affected_jobs
            if jobs:
                affected_jobs.update(jobs)
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = [
        tracker.getStageInfo(stage_id)
        for job in affected_jobs
        for stage_id in tracker.getJobInfo(job).stageIds
    ]
    if not any(stage.currentAttemptId > 0 for stage in stages if stage):
        pytest.skip("Every job ended before its shuffles could be taken away")


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_neighbours,
        queries.document_languages,
        queries.document_toxicity,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, small_tables, query):
    expected = query(spark, small_tables).collect()
    with losing_shuffles(spark):
        assert_same_rows(query(spark, small_tables).collect(), expected)

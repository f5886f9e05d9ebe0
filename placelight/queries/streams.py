"""Queries that read a source table's files as a stream and return the resulting sink table.

When rerun with the same ``output_dir``, each query resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from placelight.sources.scratch import resolve_output_folder
from placelight.sources.warehouse import Warehouse
from placelight.streaming.ratings import CurrentRatings
from placelight.streaming.results import (
    DailyPageSummary,
    ResultIngest,
    WeeklyDomainRanks,
)
from placelight.streaming.reviews import TopReviewMatches
from placelight.topics.labels import DEFAULT_TOPIC


def stream_result_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each result once into the result table or quarantine, and report its destination."""
    input_path = Warehouse(spark, data_dir).address("search_results")
    job = ResultIngest(spark, input_path, resolve_output_folder(spark, output_dir))
    job.catch_up()
    parsed_cols = ["domain", "rating_num", "reviews_num"]
    return job.ledger().select(
        "result_id", "destination", "reason", "search_date", *parsed_cols
    )


def stream_rating_summary_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current rating summary per listing URL, handling late-arriving data."""
    input_path = Warehouse(spark, data_dir).address("rating_summaries")
    job = CurrentRatings(spark, input_path, resolve_output_folder(spark, output_dir))
    job.catch_up()
    return job.read()


def stream_page_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of home page, own, competitor and negative results per location."""
    source = Warehouse(spark, data_dir)
    input_path = source.address("search_results")
    job = DailyPageSummary(source, input_path, resolve_output_folder(spark, output_dir))
    job.catch_up()
    return job.read()


def stream_weekly_domain_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly rank and rating baselines per domain, updating them as late data arrives."""
    input_path = Warehouse(spark, data_dir).address("search_results")
    job = WeeklyDomainRanks(spark, input_path, resolve_output_folder(spark, output_dir))
    job.catch_up()
    return job.read()


def stream_review_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Maintain the top 200 physician reviews by lexical similarity to a topic's examples."""
    source = Warehouse(spark, data_dir)
    labelled_df = source.read("labelled_reviews")
    input_path = source.address("reviews")
    job = TopReviewMatches(
        labelled_df, input_path, resolve_output_folder(spark, output_dir), topic
    )
    job.catch_up()
    return job.read()

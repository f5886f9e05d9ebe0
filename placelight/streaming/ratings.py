"""Streaming job for rating summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.sources.versioned import Merge
from placelight.streaming.job import FileStreamJob

_RATING_COLUMNS = (
    "num_ratings",
    "num_display_ratings",
    "num_scored_ratings",
    "overall_rating",
)


class CurrentRatings(FileStreamJob):
    """Maintains the latest rating summary and the version count (``n_versions``) per URL.

    Summaries are ordered by date and id, so late-arriving old data never overwrites newer data.
    """

    source_table = "rating_summaries"
    target_table = "current_ratings"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.dropna(subset="url").withColumn("n_versions", F.lit(1))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return _get_latest_summaries(batch_df)

    def merge(self) -> Merge:
        return _get_latest_summaries


def _get_latest_summaries(summaries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("created_date", "summary_id", *_RATING_COLUMNS)).alias(
        "latest"
    )
    return (
        summaries.groupBy("url")
        .agg(latest, F.sum("n_versions").alias("n_versions"))
        .select("url", "latest.*", "n_versions")
        .select("url", "summary_id", *_RATING_COLUMNS, "created_date", "n_versions")
    )

"""Baseline statistics for rated search results, by industry and domain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import flag, parse_number
from placelight.operators.joins import lookup
from placelight.operators.skew import KeyProbe

BASELINE_KEY = ["industry", "domain"]

# Output names for the baseline columns when they are joined to another table.
BASELINE_NAMES = {
    "avg_rating": "src_base_rating",
    "avg_reviews": "src_base_reviews",
    "avg_rank": "src_avg_rank",
}


def rated_results(results: DataFrame) -> DataFrame:
    """Filter to non-map results that have both a rating and a review count."""
    is_rated = (F.col("rating") != "") & (F.col("review_link_text") != "")
    return results.filter(is_rated & (F.col("is_map") == 0))


def domain_baselines(rated_df: DataFrame) -> DataFrame:
    """Average rank, rating and review count by industry and domain, ignoring non-numeric text."""
    return rated_df.groupBy(*BASELINE_KEY).agg(
        F.count("*").alias("ct"),
        F.avg("result_rank").alias("avg_rank"),
        F.avg(parse_number(F.col("rating"))).alias("avg_rating"),
        F.avg(parse_number(F.col("review_link_text"))).alias("avg_reviews"),
    )


def with_baseline(
    results: DataFrame, baselines: DataFrame, detector: KeyProbe
) -> DataFrame:
    """Add the baseline columns (-1 if unmatched) and the ``is_src2`` match flag to each result."""
    joined_df = lookup(
        results, baselines, BASELINE_KEY, spread_by=["result_id"], keys_like=detector
    )
    has_baseline = F.col("ct").isNotNull()
    baseline_cols = {
        new: F.when(has_baseline, F.col(old)).otherwise(-1.0)
        for old, new in BASELINE_NAMES.items()
    }
    return joined_df.withColumns({"is_src2": flag(has_baseline), **baseline_cols}).drop(
        "ct", *BASELINE_NAMES
    )

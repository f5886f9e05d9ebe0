"""Reports on scores and their contributing factors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelight.functions.numbers import fill_null
from placelight.functions.urls import url_domain
from placelight.listings.results import domain_penalties, deduplicate_results
from placelight.operators.joins import lookup
from placelight.scoring import DATED_TERM_KEY, SEARCH_KEY, TERM_KEY
from placelight.scoring.slots import PENALTY_SHARE, normalize_rank_weights


def compute_score_distribution(best_searches: DataFrame) -> DataFrame:
    """Aggregate best searches and their blended score changes by industry and score bucket."""
    return best_searches.groupBy("industry", "serp_score_gp").agg(
        F.count("*").alias("n_searches"),
        F.count_distinct("location_id").alias("n_locations"),
        F.count_distinct("tenant_id").alias("n_tenants"),
        F.avg("serp_score").alias("avg_serp_score"),
        F.avg("score_change").alias("avg_score_change"),
        F.count_if(F.col("score_change") > 0).alias("n_up"),
        F.count_if(F.col("score_change") < 0).alias("n_down"),
    )


def compute_score_movement(searches: DataFrame) -> DataFrame:
    """Compare each scored search with the previous score for the same location and term.

    Each window partition has at most one row per day, so its size is bounded by the date range.
    """
    window = Window.partitionBy(*TERM_KEY).orderBy("search_date")
    return (
        searches.dropna(subset=["location_id", "search_date", "serp_score"])
        .select(
            *DATED_TERM_KEY,
            "serp_score",
            F.lag("search_date").over(window).alias("prev_date"),
            F.lag("serp_score").over(window).alias("prev_score"),
        )
        .withColumn("movement", F.col("serp_score") - F.col("prev_score"))
    )


def compute_homepage_signals(scored_slots: DataFrame) -> DataFrame:
    """Aggregate candidate home page slots and the actual home page's map metrics per search."""
    hp_on_map = F.col("is_hp") * F.col("is_map")
    sublink_score = (F.col("w_indent") + F.col("net_me")) * F.col("w_rank")
    return (
        scored_slots.filter(F.col("result_rank") >= 0)
        .groupBy(*SEARCH_KEY)
        .agg(
            F.count_if(F.col("w_hp") > 0).alias("ct_like_hp"),
            (F.least(F.max("w_map"), F.lit(1.5)) + F.max(sublink_score)).alias(
                "hp_score"
            ),
            F.sum(hp_on_map).alias("hp_on_map"),
            F.sum(hp_on_map * F.col("overall_rating")).alias("hp_map_rating"),
            F.sum(hp_on_map * F.col("reviews_num")).alias("hp_map_reviews"),
        )
    )


def summarize_negative_content(
    results: DataFrame, bad_domains: DataFrame, position_weights: DataFrame
) -> DataFrame:
    """Aggregate result counts, best rank and total penalty per tenant and complaint site."""
    ranked = results.filter(F.col("result_rank") >= 0).withColumn(
        "domain", url_domain(F.col("url"))
    )
    # Complaints are rare, so filter to them before the deduplication shuffle.
    penalties = domain_penalties(bad_domains)
    complaints = deduplicate_results(
        lookup(ranked, penalties, ["domain"], spread_by=["result_id"], how="inner")
    )
    penalty = PENALTY_SHARE * F.col("bad_value") * F.col("w_rank")
    return (
        lookup(
            complaints,
            normalize_rank_weights(position_weights),
            ["result_rank"],
            spread_by=["result_id"],
        )
        .groupBy("tenant_id", "domain")
        .agg(
            F.count("*").alias("n_results"),
            F.count_distinct("location_code").alias("n_codes"),
            F.min("result_rank").alias("best_rank"),
            F.max("search_date").alias("last_seen"),
            F.sum(fill_null(penalty, 0.0)).alias("penalty"),
        )
    )

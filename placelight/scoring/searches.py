"""Aggregate slot scores by domain and search, and scale them to the range 0 to 999."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import (
    TOLERANCE,
    clamp,
    flag,
    snap_to_zero,
    truncate_with_tolerance,
)
from placelight.listings.known_urls import OWN
from placelight.operators.joins import lookup
from placelight.operators.ranking import filter_group_extremes
from placelight.scoring import SEARCH_KEY
from placelight.scoring.slots import compute_review_score
from placelight.settings import ScoringSettings

# A search with fewer ranked results than this was probably truncated.
_FULL_PAGE_SIZE = 11


def score_domains(slots: DataFrame) -> DataFrame:
    """Aggregate slots by search, domain and ``is_map``, scoring each domain by its best slot."""
    w_rank, net_me = F.col("w_rank"), F.col("net_me")
    source_score = compute_review_score() * net_me * w_rank
    hp_group = F.when(F.col("lacks_homepage"), -1).otherwise(F.col("is_hp"))
    is_own_listing = (F.col("is_comp") == OWN) & (F.col("is_hp_domain") == 0)
    return (
        slots.filter(F.col("result_rank") >= 0)
        .groupBy(*SEARCH_KEY, "domain", "is_map")
        .agg(
            F.count_if(F.col("result_rank") > 0).alias("num_results"),
            F.sum("is_hp").alias("num_hp"),
            snap_to_zero(F.max((F.col("w_hp") + net_me) * w_rank)).alias(
                "max_hp_score"
            ),
            F.least(F.max("w_map"), F.lit(1.5)).alias("max_w_map"),
            snap_to_zero(F.max((F.col("w_indent") + net_me) * w_rank)).alias(
                "max_w_indent"
            ),
            snap_to_zero(F.max(source_score)).alias("max_src_score"),
            snap_to_zero(F.max(source_score * F.col("is_map"))).alias("max_map_score"),
            F.max("indent_count").alias("max_indents"),
            F.max("has_map").alias("max_map"),
            snap_to_zero(F.sum(w_rank * F.col("w_else"))).alias("w_else"),
            F.max(hp_group).alias("hp_group"),
            F.max(flag(is_own_listing)).alias("is_my_src"),
        )
    )


def aggregate_search_totals(domain_scores: DataFrame) -> DataFrame:
    """Aggregate domain scores to one row per search, with signed and absolute totals.

    Home page and map scores take the maximum across domains; review site scores and penalties
    are summed.
    """
    is_non_map = F.col("is_map") == 0
    source_score = F.when(is_non_map, F.col("max_src_score")).otherwise(0.0)
    map_score = F.col("max_map_score")
    other_score = F.col("w_else")

    def compute_total(
        source_score: Column, map_score: Column, other_score: Column
    ) -> Column:
        hp_score = F.max("max_w_map") + F.max("max_w_indent")
        return snap_to_zero(
            hp_score + F.sum(source_score) + F.max(map_score) + F.sum(other_score)
        )

    max_cols = ["max_hp_score", "max_map_score", "max_indents", "max_map", "hp_group"]
    return domain_scores.groupBy(*SEARCH_KEY).agg(
        F.sum("num_results").alias("num_results"),
        F.sum("num_hp").alias("num_hp"),
        snap_to_zero(F.sum(other_score)).alias("w_else"),
        *(F.max(name).alias(name) for name in max_cols),
        snap_to_zero(F.sum(source_score)).alias("sum_src_score"),
        compute_total(source_score, map_score, other_score).alias("tot_score"),
        compute_total(F.abs(source_score), F.abs(map_score), F.abs(other_score)).alias(
            "tot_abs_score"
        ),
        F.count_if(source_score > 0).alias("num_srcs"),
        F.count_if(is_non_map & (F.col("is_my_src") == 1)).alias("num_my_srcs"),
    )


def to_points(total: Column) -> Column:
    """Scale a total to the range 0 to 999 with a piecewise linear function.

    The slope is steepest between 1 (190 points) and 7 (850 points).
    """
    points = (
        F.when(total >= 7, 850 + 50 * (total - 7))
        .when(total >= 1, 190 + 110 * (total - 1))
        .otherwise(190 + 30 * (total - 1))
    )
    return truncate_with_tolerance(clamp(points, 0.0, 999.0))


def blend_scores(
    overall_score: Column, search_score: Column, settings: ScoringSettings
) -> Column:
    """Return the weighted average of an overall score and a search score on the same scale."""
    return (
        1 - settings.search_share
    ) * overall_score + settings.search_share * search_score


def score_searches(
    totals: DataFrame, locations: DataFrame, sizes: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Add each search's score and the change it would make to the location's overall score."""
    old_score = F.col("old_rep_score")
    serp_score = F.col("serp_score")
    new_score = blend_scores(old_score, serp_score, settings)
    rep_scores = locations.select("location_id", "tenant_id", "rep_score")
    enriched = lookup(
        totals, rep_scores, ["location_id"], spread_by=SEARCH_KEY, keys_like=sizes
    )
    return enriched.withColumns(
        {
            "serp_score": to_points(F.col("tot_score")),
            "old_rep_score": F.col("rep_score") * 1000,
        }
    ).withColumns(
        {
            "serp_score_gp": F.round(serp_score, -2),
            "new_rep_score": new_score,
            "score_change": truncate_with_tolerance(new_score - old_score),
            "flag_no_reviews": flag(F.col("rep_score") == 0),
            "flag_results": flag(F.col("num_results") < _FULL_PAGE_SIZE),
            "src_diff": 2 * F.col("num_my_srcs") - F.col("num_srcs"),
        }
    )


def best_searches(searches: DataFrame) -> DataFrame:
    """Return the searches with the highest absolute total per known location, including ties."""
    return filter_group_extremes(
        searches.filter(F.col("location_id").isNotNull()),
        ["location_id"],
        "tot_abs_score",
        F.max,
        spread_by=SEARCH_KEY,
        tolerance=TOLERANCE,
    )

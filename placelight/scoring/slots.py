"""Build and score slots: search result positions, found or missing, for each location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelight.functions.numbers import clamp, flag, fill_null, snap_to_zero
from placelight.listings.known_urls import OWN, COMPETITOR
from placelight.listings.locations import SITE_SLICE
from placelight.listings.results import (
    RATING_COLUMNS,
    domain_penalties,
    lacks_stars,
    deduplicate_results,
)
from placelight.operators.joins import lookup
from placelight.scoring import SEARCH_COLUMNS
from placelight.settings import ScoringSettings

SLOT_KEY = ["kind", "result_id", "location_id", "source_code", "url", "is_comp"]
SLOT_COLUMNS = [
    *SLOT_KEY,
    *"""
    industry search_term_type term search_date result_rank subrank domain weight2 dom_wgt map_wgt
    is_hp is_hp_domain is_map has_map indent_count is_my_src rating_num reviews_num overall_rating
    """.split(),
]

# Fraction of a complaint site's bad_value applied as a penalty to slots on that domain.
PENALTY_SHARE = 0.75


def deduplicate_crawls(results: DataFrame) -> DataFrame:
    """Deduplicate raw results that differ only in ID and load time, keeping the lowest ID.

    This prevents a repeated search from being scored twice and also removes redelivered rows.
    The ``lacks_stars`` column is aggregated so rows can be split on it without a second scan.
    """
    return results.groupBy(*_get_content_columns(results)).agg(
        F.min("result_id").alias("result_id"), F.max(lacks_stars()).alias("lacks_stars")
    )


def mark_first_crawls(raw_results: DataFrame) -> DataFrame:
    """Deduplicate results and set ``is_first_crawl`` on those kept by `deduplicate_crawls`.

    The deduplicated results are already partitioned by ID, so the join only shuffles the flags.
    """
    first_crawls = deduplicate_crawls(raw_results).select(
        "result_id", F.lit(True).alias("is_first_crawl")
    )
    return deduplicate_results(raw_results).join(
        first_crawls.hint("merge"), "result_id", "left"
    )


def mark_first_crawls_without_shuffle(partitioned_results: DataFrame) -> DataFrame:
    """Shuffle-free `mark_first_crawls` for results already partitioned by search or site slice."""
    # These keys resolve almost all sort comparisons and keep each search's results contiguous.
    leading_keys = [F.xxhash64(*SEARCH_COLUMNS), "result_rank"]
    if SITE_SLICE in partitioned_results.columns:
        leading_keys.insert(0, SITE_SLICE)
    dedup_window = Window.partitionBy(
        *leading_keys, *_get_content_columns(partitioned_results)
    ).orderBy("result_id")
    return (
        partitioned_results.withColumn(
            "earlier_id", F.lag("result_id").over(dedup_window)
        )
        .filter(~F.col("earlier_id").eqNullSafe(F.col("result_id")))
        .withColumn("is_first_crawl", F.isnull("earlier_id"))
        .drop("earlier_id")
    )


def _get_content_columns(results: DataFrame) -> list[str]:
    excluded_columns = ("result_id", "loaded_at", *RATING_COLUMNS)
    return [name for name in results.columns if name not in excluded_columns]


def found_slots(results: DataFrame) -> DataFrame:
    """Convert enriched results to slots, flagging known locations that have no home page."""
    return results.withColumns(
        {
            "kind": F.lit("found"),
            "source_code": F.col("src"),
            "lacks_homepage": F.col("location_id").isNotNull() & F.col("web").isNull(),
        }
    ).select(*SLOT_COLUMNS, "lacks_homepage")


def union_slots(
    result_slots: DataFrame,
    missing_listings: DataFrame,
    missing_homepages: DataFrame,
    settings: ScoringSettings,
) -> DataFrame:
    """Union found slots with a placeholder at rank -1 for each missing listing and home page."""
    missing_defaults = {
        "result_id": F.lit(None),
        "search_term_type": F.lit(""),
        "term": F.col("location_name"),
        "search_date": F.lit(settings.as_of),
        "result_rank": F.lit(-1),
        **dict.fromkeys(["subrank", "map_wgt", "has_map", "indent_count"], F.lit(0)),
    }
    listing_columns = {
        "kind": F.lit("listing"),
        "is_comp": F.col("is_competitor"),
        "is_my_src": F.lit(1),
        "is_map": flag(F.col("source_code").contains(settings.map_source_marker)),
        **dict.fromkeys(["weight2", "dom_wgt"], F.col("weight")),
        **dict.fromkeys(["is_hp", "is_hp_domain"], F.lit(0)),
        **dict.fromkeys(["rating_num", "reviews_num"], F.lit(None)),
    }
    homepage_columns = {
        "kind": F.lit("homepage"),
        "url": F.col("web"),
        "overall_rating": F.lit(None),
        **dict.fromkeys(["source_code", "is_comp"], F.lit("")),
        **dict.fromkeys(["weight2", "is_hp", "is_hp_domain"], F.lit(1)),
        **dict.fromkeys(["dom_wgt", "is_map", "is_my_src"], F.lit(0)),
        **dict.fromkeys(["rating_num", "reviews_num"], F.lit(-1)),
    }
    return (
        result_slots.select(*SLOT_COLUMNS)
        .union(
            missing_listings.withColumns(missing_defaults | listing_columns).select(
                *SLOT_COLUMNS
            )
        )
        .union(
            missing_homepages.withColumns(missing_defaults | homepage_columns).select(
                *SLOT_COLUMNS
            )
        )
    )


def normalize_rank_weights(position_weights: DataFrame) -> DataFrame:
    """Return one ``w_rank`` per rank, scaled so the top rank has weight 1."""
    return position_weights.groupBy("result_rank").agg(
        (F.max("pos_parameter") / 2).alias("w_rank")
    )


def add_slot_weights(slots: DataFrame, position_weights: DataFrame) -> DataFrame:
    """Add rank, source and home page weights to each slot.

    Search engines show a business's own page with a map and sub-links. Each home page weight is
    the confidence that the slot is that page, multiplied by the value of its features: ``w_map``
    uses the map, ``w_indent`` the sub-links, and ``w_hp`` both.
    """
    is_hp = F.col("is_hp")
    on_hp_domain = F.col("is_hp_domain")
    map_signal = F.col("is_map") + F.col("has_map")
    map_bonus = 1.5 * F.col("has_map")
    link_signal = F.least(F.lit(1.0), F.col("indent_count") / 4)
    link_bonus = 0.75 * F.least(F.lit(2.0), F.col("indent_count") / 3)

    def compute_homepage_weight(signal: Column, bonus: Column) -> Column:
        confidence = F.greatest(signal / 4, is_hp, on_hp_domain / 2)
        return confidence * ((is_hp + on_hp_domain) / 2 + bonus)

    map_group_factor = F.when(F.col("subrank") > 0, 0.5).otherwise(1.0)
    weighted_slots = lookup(
        slots,
        normalize_rank_weights(position_weights),
        ["result_rank"],
        spread_by=SLOT_KEY,
    )
    return weighted_slots.withColumns(
        {
            "w_hp": compute_homepage_weight(
                map_signal + link_signal, map_bonus + link_bonus
            ),
            "w_map": compute_homepage_weight(map_signal, map_bonus),
            "w_indent": compute_homepage_weight(link_signal, link_bonus),
            "w_src": (3 * F.greatest("dom_wgt", "map_wgt") + 0.25) * map_group_factor,
        }
    )


def score_slots(weighted_slots: DataFrame, bad_domains: DataFrame) -> DataFrame:
    """Add each slot's score, score components and category label.

    ``net_ct`` and ``net_rating`` reward review volume and quality on weighted sources and map
    results. ``net_me`` gives full credit to the location's own page, partial credit to an unknown
    page, and negative credit to a competitor's.
    """
    is_map = F.col("is_map") == 1
    on_hp_domain = F.col("is_hp_domain")
    should_score_reviews = (F.col("weight2") > 0) | is_map
    volume_factor = clamp((fill_null("reviews_num", 0.0) + 10) / 40, 0.7, 1.2)
    # Map results use a five-star scale; other results use a 0-1 scale.
    stars = F.coalesce("rating_num", "overall_rating")
    rating = F.when(is_map, stars / 5).otherwise(F.col("rating_num"))
    quality_factor = F.when(
        rating != 0, clamp((rating - 0.4) / 0.5, -0.4, 1.2)
    ).otherwise(0.4)
    is_own = (F.col("is_comp") == OWN) | (on_hp_domain == 1)
    score_components = {
        "net_ct": F.when(should_score_reviews, volume_factor).otherwise(0.0),
        "net_rating": F.when(should_score_reviews, quality_factor).otherwise(0.0),
        "net_me": F.when(is_own, 1.0).otherwise(0.7)
        - flag(F.col("is_comp") == COMPETITOR),
        "w_else": snap_to_zero(
            0.2 * on_hp_domain + PENALTY_SHARE * fill_null("bad_value", 0.0)
        ),
    }
    score = (F.col("w_hp") + compute_review_score()) * F.col("net_me")
    rank_weighted_score = F.col("w_rank") * (F.col("slot_score") + F.col("w_else"))
    return (
        lookup(
            weighted_slots,
            domain_penalties(bad_domains),
            ["domain"],
            spread_by=SLOT_KEY,
        )
        .withColumns(score_components)
        .withColumn("net_rating", snap_to_zero(F.col("net_rating")))
        .withColumn("slot_score", snap_to_zero(score))
        .withColumns({"slot_agg": snap_to_zero(rank_weighted_score), "cat": _label()})
    )


def compute_review_score() -> Column:
    """Return a scored slot's review score, before applying the ownership factor ``net_me``."""
    return F.col("w_src") * F.col("net_ct") * F.col("net_rating")


def _label() -> Column:
    is_listed = F.col("result_rank") > 0
    is_hp = F.col("is_hp") == 1
    is_known = F.col("is_my_src") == 1
    return (
        F.when(is_hp & is_listed, "HP match")
        .when(is_hp, "HP not match")
        .when(is_known & is_listed, "src pos")
        .when(is_known, "src 0")
        .when(F.col("weight2") > 0, "src other")
        .otherwise("else")
    )

"""Suggest home pages and listings to add, based on each location's best search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import TOLERANCE
from placelight.listings.source_ranks import SOURCE_KEY
from placelight.operators.joins import lookup
from placelight.scoring import DATED_TERM_KEY
from placelight.settings import ScoringSettings

_DISPLAY_COLUMNS = ["result_rank", "rating", "review_link_text", "map_link"]
_CONTEXT_COLUMNS = [*DATED_TERM_KEY, "tenant_id", "location_name", "industry", "weight"]


def filter_results_by_searches(
    results: DataFrame, searches: DataFrame, size_summary: DataFrame
) -> DataFrame:
    """Filter location-matched results to the given searches, regardless of rank."""
    return lookup(
        results.select(
            "result_id",
            *DATED_TERM_KEY,
            "location_name",
            "domain",
            "url",
            *_DISPLAY_COLUMNS
        ),
        searches.select(*DATED_TERM_KEY),
        DATED_TERM_KEY,
        spread_by=["result_id"],
        how="left_semi",
        nulls_equal=True,
        keys_like=size_summary,
        few_match=True,
    )


def suggest_sources(
    results: DataFrame, missing_sources: DataFrame, source_domains: DataFrame
) -> DataFrame:
    """Return results whose domain maps to a missing source in the location's market.

    Join on domain first, since each domain has few sources. Starting from the missing sources
    would fan out every location to every domain ever seen for those sources.
    """
    domain_sources = source_domains.select("domain", "source_code").distinct()
    join_steps = [
        (domain_sources, ["domain"], "inner"),
        (missing_sources, SOURCE_KEY, "inner"),
        (
            source_domains,
            ["source_code", "domain", "industry", "country_lookup"],
            "left_semi",
        ),
    ]
    matches = results
    for lookup_df, join_keys, join_type in join_steps:
        matches = lookup(
            matches,
            lookup_df,
            join_keys,
            spread_by=["result_id"],
            how=join_type,
            keys_like=results,
        )
    return matches.select(
        "result_id",
        "source_code",
        *_CONTEXT_COLUMNS,
        "domain",
        *_DISPLAY_COLUMNS,
        "url"
    )


def suggest_map_listings(
    results: DataFrame, missing_sources: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Return results with a map link for locations that have no listing on the map service."""
    return lookup(
        results.filter(F.col("map_link").isNotNull()),
        missing_sources.filter(F.col("source_code") == settings.map_source),
        ["location_id"],
        spread_by=["result_id"],
        how="inner",
    ).select("result_id", *_CONTEXT_COLUMNS, *_DISPLAY_COLUMNS)


def suggest_homepages(
    best_searches: DataFrame, domains: DataFrame, found_slots: DataFrame
) -> DataFrame:
    """For locations without a home page, return slots on domains with the top home page score."""
    join_keys = DATED_TERM_KEY
    lacks_homepage = F.col("hp_group") == -1
    searches = best_searches.filter(lacks_homepage).select(
        *join_keys, "tenant_id", "max_hp_score"
    )
    domain_scores = domains.filter(lacks_homepage & F.col("domain").isNotNull()).select(
        *join_keys, "domain", F.col("max_hp_score").alias("domain_score")
    )
    top_domains = (
        lookup(
            domain_scores,
            searches,
            join_keys,
            spread_by=["domain"],
            how="inner",
            nulls_equal=True,
        )
        .filter(F.abs(F.col("domain_score") - F.col("max_hp_score")) <= TOLERANCE)
        .drop("domain_score")
        .distinct()
    )
    display_columns = ["domain", "result_rank", "url"]
    return lookup(
        found_slots.filter("lacks_homepage").select(
            "result_id", *join_keys, *display_columns
        ),
        top_domains,
        [*join_keys, "domain"],
        spread_by=["result_id"],
        how="inner",
        nulls_equal=True,
    ).select("result_id", *searches.columns, *display_columns)

"""Reconcile each location's recorded listings and homepage with its search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.listings.baselines import BASELINE_KEY, BASELINE_NAMES
from placelight.listings.known_urls import LISTING_KEY
from placelight.operators.joins import lookup, reconcile
from placelight.settings import ScoringSettings


def missing_listings(
    listings: DataFrame,
    sites: DataFrame,
    location_urls: DataFrame,
    settings: ScoringSettings,
) -> DataFrame:
    """Return crawled locations' listings on high-weight sources that appear in no search result."""
    missing_df = listings.filter(F.col("weight") >= settings.min_source_weight).filter(
        "in_serp = 0"
    )
    location_names = sites.select("location_id", "location_name")
    return lookup(
        missing_df,
        location_names,
        ["location_id"],
        spread_by=LISTING_KEY,
        how="inner",
        keys_like=location_urls,
    )


def with_baseline_rank_and_ratings(
    listings: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Add the baseline rank and ratings for each listing's industry and domain."""
    renamed_baselines = baselines.withColumnsRenamed(BASELINE_NAMES).drop("ct")
    return lookup(listings, renamed_baselines, BASELINE_KEY, spread_by=LISTING_KEY)


def missing_homepages(sites: DataFrame, serp_urls: DataFrame) -> DataFrame:
    """Return crawled locations whose raw homepage URL has no exact match in their results."""
    matched_ids = serp_urls.filter("is_typed_homepage").select("location_id")
    return (
        sites.filter(F.col("location_id").isNotNull())
        .join(matched_ids, "location_id", "left_anti")
        .select("location_id", "location_name", "web", "industry", "hp_domain")
        .withColumnRenamed("hp_domain", "domain")
    )


def unrecorded_review_sites(baselines: DataFrame, listings: DataFrame) -> DataFrame:
    """Return baselines for industry and domain pairs with rated results but no known listings."""
    return baselines.dropna(subset=BASELINE_KEY).join(
        listings.select(*BASELINE_KEY).distinct(), BASELINE_KEY, "left_anti"
    )


def recorded_listings(
    location_urls: DataFrame, locations: DataFrame, ratings: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the rated listings of all locations whose tenant appears in the crawl."""
    tenants = sites.select("tenant_id").distinct()
    tenant_locations = lookup(
        locations, tenants, ["tenant_id"], spread_by=["location_id"], how="left_semi"
    )
    rated_listings = lookup(
        location_urls.distinct(),
        ratings,
        ["url"],
        spread_by=LISTING_KEY,
        how="inner",
        keys_like=location_urls,
    )
    return lookup(
        rated_listings,
        tenant_locations.select("location_id"),
        ["location_id"],
        spread_by=LISTING_KEY,
        how="left_semi",
        keys_like=location_urls,
    )


def review_site_observations(results: DataFrame) -> DataFrame:
    """Return distinct search result observations of URLs on domains with a rating baseline."""
    return (
        results.filter(F.col("is_src2") == 1)
        .withColumnsRenamed({"rating": "rate_s", "review_link_text": "ct_s"})
        .select("location_id", "url", "src", "is_comp", "rate_s", "ct_s", "result_rank")
        .distinct()
    )


def reconcile_urls(recorded_df: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Full outer join recorded (``in_v``) and observed (``in_s``) listings, with both ratings."""
    joined_df = reconcile(
        observed_df,
        recorded_df,
        ["location_id", "url"],
        spread_by=["rate_s", "ct_s", "result_rank"],
        flags=("in_s", "in_v"),
    )
    is_recorded = F.col("in_v") == 1
    return joined_df.select(
        "location_id",
        F.when(is_recorded, F.col("source_code"))
        .otherwise(F.col("src"))
        .alias("source_code"),
        "url",
        F.when(is_recorded, F.col("is_competitor"))
        .otherwise(F.col("is_comp"))
        .alias("is_comp"),
        "in_v",
        "in_s",
        F.col("overall_rating").alias("rate_v"),
        F.col("num_ratings").alias("ct_v"),
        "rate_s",
        "ct_s",
        "result_rank",
    ).distinct()

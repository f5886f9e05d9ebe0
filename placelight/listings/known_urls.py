"""Known listings for each location, and the source and domain statistics derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import fill_null
from placelight.functions.urls import url_domain
from placelight.listings.locations import SITE_KEY
from placelight.listings.results import RATING_COLUMNS
from placelight.operators.joins import lookup
from placelight.operators.ranking import latest_per_key
from placelight.settings import ScoringSettings

LISTING_KEY = ["location_id", "source_code", "url", "is_competitor"]

# Values of is_competitor for a location's own listing and for a competitor's listing.
OWN = "F"
COMPETITOR = "T"


def current_ratings(summaries: DataFrame) -> DataFrame:
    """Return the latest ratings for each URL, breaking date ties by the highest ``summary_id``."""
    valid_df = summaries.filter(F.col("url").isNotNull()).select(
        "url", "summary_id", *RATING_COLUMNS
    )
    return latest_per_key(valid_df, ["url"], ["created_date", "summary_id"]).drop(
        "summary_id"
    )


def with_ratings(
    listings: DataFrame, ratings: DataFrame, location_urls: DataFrame
) -> DataFrame:
    """Join current ratings by URL to listings derived from ``location_urls``."""
    salt_cols = ["location_id", "source_code"]
    return lookup(
        listings, ratings, ["url"], spread_by=salt_cols, keys_like=location_urls
    )


def build_weighted_listings(
    location_urls: DataFrame, profiles: DataFrame, source_weights: DataFrame
) -> DataFrame:
    """Deduplicate listings and add the domain, market (industry and country) and source weight."""
    markets = profiles.select(
        "location_id", "industry", "country_lookup", F.lit(True).alias("has_profile")
    )
    listings_with_market = lookup(
        location_urls.distinct(),
        markets,
        ["location_id"],
        spread_by=LISTING_KEY,
        keys_like=location_urls,
    )
    weights = source_weights.withColumnRenamed("country", "country_lookup")
    weighted_listings = lookup(
        listings_with_market,
        weights,
        ["source_code", "industry", "country_lookup"],
        spread_by=LISTING_KEY,
    )
    return weighted_listings.withColumn("domain", url_domain(F.col("url")))


def with_search_presence(listings: DataFrame, serp_urls: DataFrame) -> DataFrame:
    """Add ``in_serp`` and ``best_rank`` from exact URL matches in the location's search results."""
    serp_ranks = serp_urls.select(
        "location_id", "url", F.lit(1).alias("in_serp"), "best_rank"
    )
    joined_df = listings.join(serp_ranks, ["location_id", "url"], "left")
    return joined_df.withColumn("in_serp", fill_null("in_serp", 0))


def source_domain_counts(listings: DataFrame) -> DataFrame:
    """Count listings by source, domain, industry and country."""
    return listings.groupBy("source_code", "domain", "industry", "country_lookup").agg(
        F.count("*").alias("ct"), F.max("weight").alias("weight")
    )


def industry_source_domains(listings: DataFrame) -> DataFrame:
    """Count listings by industry, source, domain and weight, across all countries."""
    return listings.groupBy("industry", "source_code", "domain", "weight").agg(
        F.count("*").alias("ct")
    )


def domain_weights(listings: DataFrame) -> DataFrame:
    """Compute the mean listing weight and the highest-weighted source per market and domain."""
    group_cols = ["industry", "country_lookup", "domain"]
    sort_key = F.struct((-F.col("weight")).alias("negated"), "source_code")
    return (
        listings.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.avg("weight").alias("avg_weight"),
            F.min(F.when(F.col("weight") > 0, sort_key)).alias("heaviest"),
        )
        .select(
            *group_cols,
            "avg_weight",
            fill_null(-F.col("heaviest.negated"), 0.0).alias("dom_wgt"),
            fill_null("heaviest.source_code", "").alias("dom_src"),
        )
    )


def weighted_domains(weights: DataFrame) -> DataFrame:
    """Drop the long tail of unweighted domains, leaving the few that can affect a result."""
    return weights.dropna(subset="avg_weight").withColumnRenamed(
        "country_lookup", "country"
    )


def location_source_stats(location_urls: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute listing counts and mean current ratings by location, source and competitor flag."""
    return (
        with_ratings(location_urls.distinct(), ratings, location_urls)
        .groupBy("location_id", "source_code", "is_competitor")
        .agg(
            F.count("*").alias("ct"),
            F.avg("num_ratings").alias("avg_num_ratings"),
            F.avg("overall_rating").alias("avg_rating"),
        )
    )


def rated_map_listings(
    listings: DataFrame, ratings: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Return map service listings that have both a location profile and ratings."""
    is_map_listing = F.col("source_code").startswith(
        settings.map_source_marker
    ) & F.col("has_profile")
    return lookup(
        listings.filter(is_map_listing),
        ratings,
        ["url"],
        spread_by=LISTING_KEY,
        how="inner",
    )


def map_listing_stats(map_listings: DataFrame) -> DataFrame:
    """Average map listing weights and ratings by location and competitor flag."""
    metric_cols = ["weight", "num_ratings", "num_display_ratings", "overall_rating"]
    return map_listings.groupBy("location_id", "is_competitor", "industry").agg(
        F.count("*").alias("ct"),
        *(F.avg(name).alias(name) for name in metric_cols),
        F.max("created_date").alias("created_date"),
    )


def with_map_domain_weight(
    sites: DataFrame, weights: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Add the map service's domain weight for each site's market."""
    map_weights = weights.filter(F.col("domain") == settings.map_domain).select(
        "industry", "country", F.col("dom_wgt").alias("map_domain_weight")
    )
    return lookup(sites, map_weights, ["industry", "country"], spread_by=SITE_KEY)


def with_own_map(sites: DataFrame, map_stats: DataFrame) -> DataFrame:
    """Add an ``own_map`` struct with the weight and ratings of the location's own map listings."""
    own_map_stats = map_stats.filter(F.col("is_competitor") == OWN).select(
        "location_id", F.struct("weight", *RATING_COLUMNS).alias("own_map")
    )
    return lookup(sites, own_map_stats, ["location_id"], spread_by=SITE_KEY)

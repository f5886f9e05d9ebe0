"""Queries on locations, their known listings, and review sources."""

from pyspark.sql import DataFrame, SparkSession

from placelight.listings import gaps, known_urls, locations
from placelight.listings.results import RATING_COLUMNS
from placelight.plans import layouts
from placelight.queries.common import build_scoring_graph, publish, read_table


def homepage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count locations per home page and publish the counts as a full refresh."""
    counts_df = locations.homepage_counts(read_table(spark, data_dir, "locations"))
    return publish(counts_df, "homepage_counts", output_dir)


def location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's effective industry, lookup country and shared home page count."""
    return build_scoring_graph(spark, data_dir).location_profile


def known_url_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known listing's weight, domain, ratings and whether it appears in searches."""
    return build_scoring_graph(spark, data_dir).known_url_profile


def source_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains used by each review source, per industry and country."""
    return build_scoring_graph(spark, data_dir).source_domain_counts


def industry_source_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per industry, source, domain and weight, across all countries."""
    return known_urls.industry_source_domains(
        build_scoring_graph(spark, data_dir).listings
    )


def domain_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean source weight and top-weighted source per domain, industry and country."""
    return build_scoring_graph(spark, data_dir).domain_weights


def location_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and mean current ratings per location and source."""
    graph = build_scoring_graph(spark, data_dir)
    return known_urls.location_source_stats(graph.table("location_urls"), graph.ratings)


def map_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated map service listing with its weight and current ratings."""
    listings_df = build_scoring_graph(spark, data_dir).map_listings
    return listings_df.select(
        *known_urls.LISTING_KEY, "industry", "weight", *RATING_COLUMNS
    )


def map_listing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean weight and ratings of each location's own and competitor map listings."""
    return build_scoring_graph(spark, data_dir).map_listing_stats


def url_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile known listings with the review-site listings found in search results."""
    materialized_stages = "sites", "domain_baselines", "recorded_listings", "sightings"
    return build_scoring_graph(spark, data_dir, *materialized_stages).url_reconciliation


def missing_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings on high-weight sources that never appear in their location's searches."""
    graph = build_scoring_graph(
        spark, data_dir, "sites", "domain_baselines", "unshown_listings"
    )
    missing_df = gaps.with_baseline_rank_and_ratings(
        graph.unshown_listings, graph.domain_baselines
    )
    return missing_df.select(*layouts.MISSING_LISTINGS)


def missing_homepages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searched locations whose raw home page URL appears in none of their results."""
    return build_scoring_graph(spark, data_dir, "sites").missing_homepages


def unrecorded_review_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domains that have rated results in an industry's searches but no known listing."""
    graph = build_scoring_graph(spark, data_dir)
    return gaps.unrecorded_review_sites(graph.domain_baselines, graph.listings)


def location_source_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank review sources by weight within each location."""
    return build_scoring_graph(spark, data_dir).location_source_ranks


def industry_source_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank review sources by weight within each industry, per country and across countries."""
    return build_scoring_graph(spark, data_dir).industry_source_ranks


def location_industry_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked review sources for each location's industry and country."""
    return build_scoring_graph(spark, data_dir).location_industry_sources


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's own known listings per ranked source, including sources with none."""
    return build_scoring_graph(spark, data_dir, "location_source_ranks").source_coverage

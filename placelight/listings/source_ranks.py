"""Rank review sources by weight for each location or industry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.listings.known_urls import OWN, with_ratings
from placelight.operators.joins import lookup, materialize_for_size_estimate
from placelight.operators.ranking import rank_within
from placelight.operators.skew import KeyProbe
from placelight.settings import ScoringSettings

SOURCE_KEY = ["location_id", "source_code"]


def deduplicate_source_weights(source_weights: DataFrame) -> DataFrame:
    """Keep the maximum weight for each source, industry and country."""
    return source_weights.groupBy("source_code", "industry", "country").agg(
        F.max("weight").alias("weight")
    )


def rank_industry_sources(
    source_weights: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Rank deduplicated weights within an industry, per country (``src_rank``) and overall."""
    ranked = source_weights.filter(F.col("weight") > settings.min_source_weight)
    for rank_col, group_cols in {
        "src_rank": ["industry", "country"],
        "industry_rank": ["industry"],
    }.items():
        ranked = rank_within(
            ranked, group_cols, "weight", rank_col, spread_by=["source_code"]
        )
    return ranked


def location_industry_sources(
    profiles: DataFrame, industry_ranks: DataFrame
) -> DataFrame:
    """Return the ranked sources for each location's industry and its country as entered."""
    markets = profiles.select("location_id", "industry", "country")
    return lookup(
        markets,
        industry_ranks,
        ["industry", "country"],
        spread_by=["location_id"],
        how="inner",
    ).select(*SOURCE_KEY, "country", "industry", "weight", "src_rank", "industry_rank")


def rank_location_sources(
    location_weights: DataFrame, locations: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Rank each known location's sources that meet the threshold, deduplicated by max weight."""
    sort_key = F.struct(
        -F.col("weight"),
        F.isnull("industry"),
        "industry",
        F.isnull("country"),
        "country",
        "weight",
    )
    max_weights = (
        location_weights.filter(F.col("weight") >= settings.min_source_weight)
        .dropna(subset=SOURCE_KEY)
        .groupBy(*SOURCE_KEY)
        .agg(F.min(sort_key).alias("row"))
        .select(*SOURCE_KEY, "row.country", "row.industry", "row.weight")
        .withColumnRenamed("country", "country_lookup")
    )
    max_weights = materialize_for_size_estimate(max_weights, "heaviest_weights")
    skew_options = {
        "spread_by": ["source_code"],
        "keys_like": KeyProbe(location_weights),
    }
    ranked = rank_within(
        max_weights, ["location_id"], "weight", "src_rank", **skew_options
    )
    location_tenants = locations.select("location_id", "tenant_id")
    joined = lookup(
        ranked, location_tenants, ["location_id"], how="inner", **skew_options
    )
    value_cols = ["tenant_id", "country_lookup", "industry", "weight", "src_rank"]
    return joined.select(*SOURCE_KEY, *value_cols)


def source_coverage(
    ranks: DataFrame, location_urls: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per ranked source and own listing; ``db_url`` is null if there is none."""
    own_listings = _own_listings(location_urls).distinct()
    covered = lookup(
        with_ratings(own_listings, ratings, location_urls),
        ranks,
        SOURCE_KEY,
        spread_by=["url"],
        how="inner",
        keys_like=location_urls,
    )
    value_cols = [name for name in ranks.columns if name not in SOURCE_KEY]
    return covered.unionByName(lacking_sources(ranks, location_urls), True).select(
        *SOURCE_KEY,
        F.col("url").alias("db_url"),
        *value_cols,
        "num_display_ratings",
        "overall_rating"
    )


def lacking_sources(ranks: DataFrame, location_urls: DataFrame) -> DataFrame:
    """Return the ranked sources on which a location has no known listing of its own."""
    covered = _own_listings(location_urls).select(*SOURCE_KEY).distinct()
    return ranks.join(covered, SOURCE_KEY, "left_anti")


def _own_listings(location_urls: DataFrame) -> DataFrame:
    is_own = (F.col("is_competitor") == OWN) & F.col("url").isNotNull()
    return location_urls.filter(is_own).select(*SOURCE_KEY, "url")

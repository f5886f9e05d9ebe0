"""Resolve each location's effective industry, country and homepage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import fill_null
from placelight.functions.urls import extract_domain, extract_host, normalize_homepage
from placelight.operators.joins import lookup
from placelight.operators.skew import ROW_COUNT, SALT, find_hot_keys
from placelight.settings import ScoringSettings

# The crawler's key for the place it searched for (a "site"). It may not match a known location.
SITE_KEY = ["tenant_id", "location_code"]
# Partition key column added by `SiteSlices`.
SITE_SLICE = "site_slice"


def lookup_country(country: Column) -> Column:
    """Return the country for source weight lookups: GB for GB, US for any other non-null value."""
    return F.when(country == "GB", "GB").when(country.isNotNull(), "US")


def homepage_counts(locations: DataFrame) -> DataFrame:
    """Count locations per raw homepage URL (``web``), including null."""
    return locations.groupBy("web").agg(F.count("*").alias("hp_count"))


def profile_locations(locations: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return known tenants' locations with ``country_lookup``, ``hp_count`` and resolved industry."""
    tenant_locations = _with_tenant_industry(locations, tenants, "location_id", "inner")
    joined_df = lookup(
        tenant_locations,
        homepage_counts(locations),
        ["web"],
        spread_by=["location_id"],
        keys_like=locations,
    )
    return joined_df.withColumns(
        {
            "industry": F.coalesce("industry", "tenant_industry"),
            "country_lookup": lookup_country(F.col("country")),
        }
    ).drop("tenant_industry")


def build_site_profiles(
    results: DataFrame,
    profiles: DataFrame,
    tenants: DataFrame,
    settings: ScoringSettings,
) -> DataFrame:
    """Build one row per crawled site, with its location profile or defaults if unmatched.

    Fallbacks and homepages are resolved once per site, so the much larger results table needs
    only one join. If several locations share a site key, the one with the lowest ID is used.
    """
    profile_cols = (
        "location_id location_name web industry country_lookup hp_count".split()
    )
    location_lookup = (
        profiles.groupBy(*SITE_KEY)
        .agg(F.min(F.struct(*profile_cols)).alias("location"))
        .select(*SITE_KEY, "location.*")
    )
    sites = results.groupBy(*SITE_KEY).agg(F.count("*").alias("n_results"))
    return (
        _with_tenant_industry(sites, tenants, "location_code", "left")
        .join(location_lookup, SITE_KEY, "left")
        .withColumns(
            {
                "industry": F.coalesce("industry", "tenant_industry"),
                "country": fill_null("country_lookup", "US"),
                "hp_count": fill_null("hp_count", 0),
                "hp": normalize_homepage(F.col("web"), settings.host_aliases),
            }
        )
        .withColumn("hp_domain", extract_domain(extract_host(F.col("hp"))))
        .drop("tenant_industry", "country_lookup")
    )


def site_sizes(sites: DataFrame) -> DataFrame:
    """Return result counts by site and location, for hot key detection."""
    return sites.select(*SITE_KEY, "location_id", F.col("n_results").alias(ROW_COUNT))


class SiteSlices:
    """Partitions results by site, so deduplication and the site join share one shuffle.

    Hot sites, detected from `site_sizes`, are salted across multiple partitions.
    """

    def __init__(self, sizes: DataFrame):
        self._hot = find_hot_keys(sizes, SITE_KEY)

    def partition(self, results: DataFrame, together: Sequence[str]) -> DataFrame:
        """Repartition by a new `SITE_SLICE`, colocating a site's rows that match on ``together``."""
        salted_df = self._hot.scatter(results, together) if self._hot else results
        # Rows compress best with columns shared by adjacent rows first and other strings last.
        key_cols = [*SITE_KEY, *together]
        dtypes = dict(results.dtypes)
        columns = sorted(
            dtypes, key=lambda name: (name not in key_cols, dtypes[name] == "string")
        )
        return salted_df.select(self._name().alias(SITE_SLICE), *columns).repartition(
            SITE_SLICE
        )

    def join(self, partitioned_df: DataFrame, sites: DataFrame) -> DataFrame:
        """Left join the site columns on `SITE_SLICE`, then drop the join key."""
        salted_df = self._hot.replicate(sites) if self._hot else sites
        keyed_sites = salted_df.withColumn("_slice", self._name()).drop(SALT, *SITE_KEY)
        joined_df = partitioned_df.join(
            keyed_sites, F.col(SITE_SLICE) == F.col("_slice"), "left"
        )
        return joined_df.drop(SITE_SLICE, "_slice")

    def _name(self) -> Column:
        """Build a unique key per site and salt, distinguishing null from empty location codes."""
        tenant = fill_null(F.col("tenant_id").cast("string"), "")
        salt = F.col(SALT).cast("string") if self._hot else F.lit("")
        return F.concat_ws(":", tenant, salt, "location_code")


def with_location_id(
    df: DataFrame, sites: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``location_id``, dropping rows whose site does not match a known location."""
    known_sites = sites.select(*SITE_KEY, "location_id").dropna()
    sizes = site_sizes(sites)
    return lookup(
        df, known_sites, SITE_KEY, spread_by=salt_cols, how="inner", keys_like=sizes
    )


def _with_tenant_industry(
    df: DataFrame, tenants: DataFrame, row_key: str, how: str
) -> DataFrame:
    industries = tenants.select("tenant_id", F.col("industry").alias("tenant_industry"))
    return lookup(df, industries, ["tenant_id"], spread_by=[row_key], how=how)

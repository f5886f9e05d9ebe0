"""Reports on crawl coverage and search results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.urls import url_domain
from placelight.listings.known_urls import OWN, COMPETITOR
from placelight.listings.locations import SITE_KEY, site_sizes, with_location_id
from placelight.listings.results import deduplicate_results
from placelight.operators.joins import lookup

_TERM = ["search_term_type", "term"]


def coverage_counts(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Count results and distinct terms per tenant, per location and per industry in one scan."""
    term_counts = deduplicate_results(results).groupBy(*SITE_KEY, *_TERM).count()
    sizes = site_sizes(sites)
    joined_df = lookup(
        term_counts, sites, SITE_KEY, spread_by=_TERM, nulls_equal=True, keys_like=sizes
    )
    levels = {"tenant": "tenant_id", "location": "location_id", "industry": "industry"}
    return (
        joined_df.withColumns(
            {level: F.col(name).cast("string") for level, name in levels.items()}
        )
        .unpivot([*_TERM, "count"], list(levels), "level", "key_value")
        .groupBy("level", "key_value")
        .agg(
            F.sum("count").alias("n_results"),
            F.count_distinct(F.struct(*_TERM)).alias("n_terms"),
        )
    )


def location_terms(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the distinct search terms for each known location."""
    terms = results.select(*SITE_KEY, *_TERM).distinct()
    return with_location_id(terms, sites, _TERM).select("location_id", *_TERM)


def term_volumes(deduplicated_df: DataFrame) -> DataFrame:
    """Compute each term's result count and its mean and minimum search engine hit count."""
    return deduplicated_df.groupBy("term").agg(
        F.count("*").alias("ct"),
        F.avg("total_search_count").alias("total_search_count"),
        F.min("total_search_count").alias("min_tsc"),
    )


def domain_reach(results: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute each domain's best rank and approximate distinct counts of sites and terms.

    These HyperLogLog sketches start sparse, so long-tail domains cost a few bytes each, whereas
    ``approx_count_distinct`` would shuffle kilobytes. A precision of 14 bits gives about 1% error.
    """

    def estimate_distinct(condition: Column, *columns: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(condition, F.xxhash64(*columns)), precision_bits
        )
        return F.hll_sketch_estimate(sketch)

    has_site = F.col("tenant_id").isNotNull() & F.col("location_code").isNotNull()
    return (
        results.filter(F.col("url").isNotNull())
        .groupBy(url_domain(F.col("url")).alias("domain"))
        .agg(
            F.min(F.when(F.col("result_rank") > 0, F.col("result_rank"))).alias(
                "best_rank"
            ),
            estimate_distinct(has_site, *SITE_KEY).alias("n_locations"),
            estimate_distinct(F.col("term").isNotNull(), "term").alias("n_terms"),
        )
    )


def competitor_exposure(matched_df: DataFrame) -> DataFrame:
    """Compare own and competitor rankings and count competitor wins, per location and source.

    ``matched_df`` may contain duplicates. It is deduplicated after filtering, when few rows remain.
    """
    is_own = F.col("is_comp") == OWN
    is_competitor = F.col("is_comp") == COMPETITOR
    rank = F.col("result_rank")
    searches = (
        deduplicate_results(
            matched_df.filter((rank >= 0) & F.col("is_comp").isin(OWN, COMPETITOR))
        )
        .groupBy("location_id", "src", *_TERM, "search_date")
        .agg(
            F.count_if(is_own).alias("own"),
            F.count_if(is_competitor).alias("rival"),
            F.min(F.when(is_own, rank)).alias("own_rank"),
            F.min(F.when(is_competitor, rank)).alias("rival_rank"),
        )
    )
    is_outranked = F.col("own_rank").isNull() | (
        F.col("rival_rank") < F.col("own_rank")
    )
    return searches.groupBy("location_id", "src").agg(
        F.sum("own").alias("own_results"),
        F.sum("rival").alias("rival_results"),
        F.min("own_rank").alias("own_best_rank"),
        F.min("rival_rank").alias("rival_best_rank"),
        F.count("*").alias("n_searches"),
        F.count_if(is_outranked).alias("n_lost"),
    )

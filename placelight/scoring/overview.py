"""Build the dashboard table and its underlying results page summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import TOLERANCE, flag
from placelight.operators.joins import null_safe_join, lookup
from placelight.scoring import DATED_TERM_KEY, NOT_SHOWN_RANK, TERM_KEY
from placelight.settings import ScoringSettings

# A term is broad once its hit count or its number of best searches reaches these thresholds.
_BROAD_HITS = 1_000_000
_BROAD_SEARCHES = 3
# The home page score of an unrelated page ranked first.
_UNRELATED_HP_SCORE = 0.7


def summarize_pages(results: DataFrame, settings: ScoringSettings) -> DataFrame:
    """Aggregate home page, own listing, map and negative content metrics.

    Returns one row per location and term, across all dates.
    """
    is_hp_domain = F.col("is_hp_domain") == 1
    is_bad_domain = F.col("is_bad_domain") == 1
    is_map = F.col("is_map") == 1
    indents = F.col("indent_count")
    from_map_service = is_map | (F.col("domain") == settings.map_domain)

    def min_rank_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("result_rank")).otherwise(NOT_SHOWN_RANK))

    return results.groupBy(*TERM_KEY).agg(
        F.count("*").alias("ct"),
        F.sum("is_hp").alias("sum_is_hp"),
        F.sum("is_my_src").alias("sum_my_srcs"),
        F.count_if(from_map_service).alias("sum_map"),
        F.count_if(from_map_service & is_hp_domain).alias("sum_map_hp"),
        F.count_if(is_hp_domain & is_map & (F.col("has_map") == 0)).alias(
            "hp_missing_rhs"
        ),
        F.sum(F.when(is_hp_domain & (indents > 3), indents).otherwise(0)).alias(
            "hp_indents"
        ),
        F.count_if(is_bad_domain).alias("neg_content_ct"),
        min_rank_where(is_hp_domain).alias("min_hp_rank"),
        min_rank_where(is_bad_domain).alias("neg_content_worst_rank"),
    )


def count_best_terms(best_searches: DataFrame) -> DataFrame:
    """Count the best searches per term. A high count means the term is not distinctive."""
    return best_searches.groupBy("term").agg(F.count("*").alias("term_ct"))


def location_overview(
    best_searches: DataFrame,
    pages: DataFrame,
    sources: DataFrame,
    volumes: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Enrich each best search with its page summary, top sources and term quality flags.

    ``broad_term`` flags a common term with no results for the location, ``bad_term`` a term that
    returns neither a home page nor a review site, and ``missing_map`` a location that appears in
    the results without a map.
    """
    hit_counts = volumes.select("term", "total_search_count")
    term_stats = count_best_terms(best_searches).join(hit_counts, "term", "left")
    enriched = lookup(best_searches, term_stats, ["term"], spread_by=DATED_TERM_KEY)
    hp_counts = profiles.select("location_id", "hp_count")
    enriched = lookup(
        enriched,
        hp_counts,
        ["location_id"],
        spread_by=DATED_TERM_KEY,
        keys_like=best_searches,
    )
    # A location and term have at most one best search per day, so these join keys are not skewed.
    for details in (pages, sources):
        enriched = null_safe_join(enriched, details, TERM_KEY, "left")

    is_common = (F.col("total_search_count") >= _BROAD_HITS) | (
        F.col("term_ct") >= _BROAD_SEARCHES
    )
    has_own_listing = F.col("src1_mine").eqNullSafe(1) | F.col("src2_mine").eqNullSafe(
        1
    )
    no_own_results = (
        (F.col("sum_src_score") == 0) & (F.col("sum_is_hp") == 0) & ~has_own_listing
    )
    no_homepage = F.col("max_hp_score") <= _UNRELATED_HP_SCORE + TOLERANCE
    is_found = F.col("sum_is_hp") + F.col("sum_my_srcs") > 0
    return enriched.withColumns(
        {
            "broad_term": flag(is_common & no_own_results),
            "bad_term": flag(no_homepage & (F.col("num_srcs") == 0)),
            "missing_map": flag(is_found & (F.col("sum_map") == 0)),
        }
    )

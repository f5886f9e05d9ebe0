"""Report how each location's top review sources rank in its searches.

A source can have many listings and many results, so this many-to-many join runs last and only for
reports at that grain. ``size_summary`` is used to detect skewed locations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelight.functions.numbers import flag, fill_null
from placelight.listings.source_ranks import SOURCE_KEY
from placelight.operators.joins import null_safe_join, lookup
from placelight.operators.ranking import filter_group_extremes, pivot_top_k
from placelight.operators.skew import find_hot_keys, has_oversized_key
from placelight.scoring import NOT_SHOWN_RANK, TERM_KEY

TOP_SOURCES = 2

_SOURCE_TERM_KEY = [*SOURCE_KEY, "search_term_type", "term"]
_ROW_KEY = [*SOURCE_KEY, "db_url", "search_term_type", "term", "result_id"]
_SOURCE_COLUMNS = ["src_rank", "num_display_ratings", "overall_rating"]
_RESULT_COLUMNS = ["result_rank", "serp_url", "rating", "review_link_text", "is_my_src"]


def leading_ranks(ranked_sources: DataFrame) -> DataFrame:
    """Filter to each location's top sources, including ties."""
    return ranked_sources.filter(F.col("src_rank") <= TOP_SOURCES)


def leading_sources(coverage: DataFrame) -> DataFrame:
    """Return coverage rows for each location's top sources, including ties."""
    return leading_ranks(coverage).select(*SOURCE_KEY, "db_url", *_SOURCE_COLUMNS)


def source_hits(
    top_sources: DataFrame, results: DataFrame, size_summary: DataFrame
) -> DataFrame:
    """Return listed results attributed to one of their location's top sources."""
    listed_results = (
        results.filter(F.col("result_rank") >= 0)
        .withColumnsRenamed({"top_src": "source_code", "url": "serp_url"})
        .select(*_SOURCE_TERM_KEY, "result_id", *_RESULT_COLUMNS)
    )
    source_keys = top_sources.select(*SOURCE_KEY).distinct()
    join_options = {"how": "left_semi", "keys_like": size_summary, "few_match": True}
    return lookup(
        listed_results, source_keys, SOURCE_KEY, spread_by=["result_id"], **join_options
    )


def top_source_results(
    top_sources: DataFrame, terms: DataFrame, hits: DataFrame, size_summary: DataFrame
) -> DataFrame:
    """Return the hits for each top-source listing and term, or a placeholder row if there are none.

    The hits are the large side, and an outer join could not split their skewed keys. Source-term
    pairs without hits are therefore found separately with an anti join.
    """
    source_terms = _join_terms(
        top_sources.select(*SOURCE_KEY).distinct(), terms, size_summary
    )
    hit_keys = hits.select(*_SOURCE_TERM_KEY).distinct()
    unmatched_terms = null_safe_join(
        source_terms, hit_keys, _SOURCE_TERM_KEY, "left_anti"
    )
    results = hits.unionByName(unmatched_terms, allowMissingColumns=True)
    return _join_listings(results, top_sources, size_summary).select(
        *_ROW_KEY, *_SOURCE_COLUMNS, *_RESULT_COLUMNS
    )


def get_best_ranked_results(
    top_sources: DataFrame, terms: DataFrame, hits: DataFrame, size_summary: DataFrame
) -> DataFrame:
    """Return the best-ranked results per top source and term, including ties and unmatched sources.

    Each source-term pair gets a placeholder row that sorts after any hit. A single window then
    finds both the best hits and the unmatched pairs, and Spark prunes lower-ranked rows before the
    shuffle. Falls back to joining hits to their best rank only if one term's ties could overload
    a task.
    """
    columns = [
        *_ROW_KEY,
        "src_rank",
        "overall_rating",
        "result_rank",
        "serp_url",
        "is_my_src",
    ]
    if has_oversized_key(find_hot_keys(hits, _SOURCE_TERM_KEY)):
        best_hits = filter_group_extremes(
            hits, _SOURCE_TERM_KEY, "result_rank", F.min, spread_by=["result_id"]
        )
        return top_source_results(top_sources, terms, best_hits, size_summary).select(
            *columns
        )
    source_terms = _join_terms(
        top_sources.select(*SOURCE_KEY).distinct(), terms, size_summary
    )
    rank_expr = F.rank().over(
        Window.partitionBy(*_SOURCE_TERM_KEY).orderBy(F.asc_nulls_last("result_rank"))
    )
    ranked_results = hits.unionByName(
        source_terms, allowMissingColumns=True
    ).withColumn("_place", rank_expr)
    return _join_listings(
        ranked_results.filter(F.col("_place") == 1), top_sources, size_summary
    ).select(*columns)


def summarize_top_sources(
    top_sources: DataFrame, terms: DataFrame, hits: DataFrame, size_summary: DataFrame
) -> DataFrame:
    """Aggregate the best rank, average ratings and known-listing flags per top source and term."""
    listing_aggs = {
        "no_db_url": F.max(flag(F.col("db_url").isNull())),
        "avg_display_ratings": F.avg("num_display_ratings"),
        "avg_rating": F.avg("overall_rating"),
    }
    source_stats = top_sources.groupBy(*SOURCE_KEY, "src_rank").agg(
        *(expr.alias(name) for name, expr in listing_aggs.items())
    )
    hit_stats = hits.groupBy(*_SOURCE_TERM_KEY).agg(
        F.max("is_my_src").alias("is_my_src"), F.min("result_rank").alias("min_rank")
    )
    return (
        null_safe_join(
            _join_terms(source_stats, terms, size_summary),
            hit_stats,
            _SOURCE_TERM_KEY,
            "left",
        )
        .withColumn("min_rank", fill_null("min_rank", NOT_SHOWN_RANK))
        .select(*_SOURCE_TERM_KEY, "src_rank", "is_my_src", *listing_aggs, "min_rank")
    )


def pivot_top_sources(summary: DataFrame) -> DataFrame:
    """Pivot top sources into ``src1`` and ``src2`` columns, with one row per location and term."""
    column_templates = {
        "src{}": F.col("source_code"),
        "src{}_cat": F.when(F.col("no_db_url") == 1, -1).otherwise(1),
        "src{}_rank": F.col("min_rank"),
        "src{}_rating": F.col("avg_rating"),
        "src{}_mine": F.col("is_my_src"),
    }
    return pivot_top_k(
        summary, TERM_KEY, ["src_rank", "source_code"], TOP_SOURCES, column_templates
    )


def _join_terms(
    sources: DataFrame, terms: DataFrame, size_summary: DataFrame
) -> DataFrame:
    return lookup(
        terms,
        sources,
        ["location_id"],
        spread_by=TERM_KEY,
        how="inner",
        keys_like=size_summary,
    )


def _join_listings(
    results: DataFrame, top_sources: DataFrame, size_summary: DataFrame
) -> DataFrame:
    spread_by = [*TERM_KEY, "result_id"]
    return lookup(
        results,
        top_sources,
        SOURCE_KEY,
        spread_by=spread_by,
        how="inner",
        keys_like=size_summary,
    )

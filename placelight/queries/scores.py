"""Queries on scores, and the suggestions and dashboards built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.plans import layouts
from placelight.queries.common import build_scoring_graph, publish
from placelight.scoring import overview, reports, suggestions


def slot_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union search results, missing listings and missing home pages into one table of slots."""
    return build_scoring_graph(spark, data_dir, "sites", "shown_urls").slot_union


def slot_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's position, home page similarity, map, sub-link and source weights."""
    graph = build_scoring_graph(spark, data_dir, "sites", "shown_urls")
    return graph.weigh(graph.slot_union).select(*layouts.SLOT_WEIGHTS)


def slot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each slot based on its weights, rating, owner and any penalty."""
    return build_scoring_graph(spark, data_dir, "sites", "shown_urls").slot_scores


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slot scores per search and domain, scoring each domain by its best slot."""
    return build_scoring_graph(spark, data_dir).domain_scores


def search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's home page, source, map and penalty scores, and their totals."""
    return build_scoring_graph(spark, data_dir).searches.select(*layouts.SEARCH_TOTALS)


def search_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each search from 0 to 999, blend it into the overall score, and publish the result."""
    scores_df = build_scoring_graph(spark, data_dir).search_scores
    return publish(scores_df, "search_scores", output_dir)


def homepage_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home-page-like slots per search and report the actual home page's map performance."""
    graph = build_scoring_graph(spark, data_dir)
    return reports.compute_homepage_signals(graph.score(graph.slots_to_score))


def best_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search with the highest absolute total for each location, including ties."""
    return build_scoring_graph(spark, data_dir, "searches").best_searches


def best_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count best searches per term to identify terms that discriminate poorly between locations."""
    return overview.count_best_terms(best_searches(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's location distribution by score bucket and the effect of blending."""
    return reports.compute_score_distribution(best_searches(spark, data_dir))


def score_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score change between consecutive crawls for each location and term."""
    return reports.compute_score_movement(build_scoring_graph(spark, data_dir).searches)


def negative_content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the complaint sites in each tenant's searches, with their ranks and penalties."""
    get_table = build_scoring_graph(spark, data_dir).table
    return reports.summarize_negative_content(
        get_table("search_results"),
        get_table("bad_domains"),
        get_table("position_weights"),
    )


def source_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest listings to add from best-search results on high-weight sources a location lacks."""
    return build_scoring_graph(
        spark, data_dir, "sites", "searches", "best_results"
    ).source_suggestions


def map_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest map listings for locations with none on record, using best-search map links."""
    graph = build_scoring_graph(spark, data_dir, "lacking_sources")
    missing_map_df = graph.lacking_sources.filter(
        F.col("source_code") == graph.settings.map_source
    )
    results_df = graph.only_for(
        missing_map_df, ["searches", "best_results"]
    ).best_results
    return suggestions.suggest_map_listings(results_df, missing_map_df, graph.settings)


def homepage_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish candidate home pages for locations without one, ranked by confidence."""
    graph = build_scoring_graph(spark, data_dir)
    no_homepage_df = graph.table("locations").filter(F.isnull("web"))
    graph = graph.only_for(no_homepage_df, ["found_slots", "domain_scores", "searches"])
    return publish(graph.homepage_suggestions, "homepage_suggestions", output_dir)


def top_source_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results from each location's top two sources for each of its terms."""
    return build_scoring_graph(
        spark, data_dir, "sites", "leading_sources", "source_hits"
    ).top_source_results


def top_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best rank, ratings and ownership of each location's top two sources, per term."""
    return build_scoring_graph(
        spark, data_dir, "sites", "leading_sources"
    ).top_source_summary


def top_source_best_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-ranked result per top source and term, including sources with no results."""
    graph = build_scoring_graph(
        spark, data_dir, "sites", "leading_sources", "source_hits"
    )
    return graph.top_source_best_results


def top_sources_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top two sources in wide format, with one row per term."""
    return build_scoring_graph(
        spark, data_dir, "sites", "leading_sources"
    ).top_sources_side_by_side


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the home page, listing, map and complaint results in each location's searches."""
    return build_scoring_graph(spark, data_dir).page_summary


def location_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard table: each best search with its score, top sources and warnings."""
    graph = build_scoring_graph(
        spark, data_dir, "sites", "searches", "enriched", "leading_sources"
    )
    return publish(graph.location_overview, "location_overview", output_dir)

"""Queries on individual search results, and crawl reports."""

from pyspark.sql import DataFrame, SparkSession

from placelight.listings import baselines, crawl_reports, known_urls, matching, results
from placelight.operators.profile import approximate_profile
from placelight.plans.graph import Detail
from placelight.queries.common import build_scoring_graph, publish, read_table
from placelight.settings import DEFAULT_SETTINGS


def result_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw results and parse them into flags, a location key and numeric columns."""
    required_cols = "tenant_id location_code has_map map_link indent_count rating review_link_text".split()
    deduped_df = results.deduplicate_results(
        read_table(spark, data_dir, "search_results"), *required_cols
    )
    flag_cols = ["has_map", "is_map", "indent_count"]
    numeric_cols = ["rating_num", "reviews_num"]
    parsed_df = results.parse_results(results.with_crawl_labels(deduped_df))
    return parsed_df.select(
        "result_id", "location_key", *flag_cols, "rating_raw", *numeric_cols
    )


def result_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's normalized URL variants, host and domain."""
    deduped_df = results.deduplicate_results(
        read_table(spark, data_dir, "search_results"), "url"
    )
    urls_df = results.with_url_variants(deduped_df, DEFAULT_SETTINGS)
    return urls_df.select(
        "result_id", "url_noscheme", "url_noslash", "url_norm", "host", "domain"
    )


def result_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's location, home page, industry and country, or defaults if unmatched."""
    results_df = build_scoring_graph(spark, data_dir).results()
    return results_df.select(
        "result_id", "location_id", "web", "industry", "country", "hp_count"
    )


def homepage_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each result matches its location's home page or home page domain."""
    results_df = build_scoring_graph(spark, data_dir).results()
    return results_df.select("result_id", "hp", "hp_domain", "is_hp", "is_hp_domain")


def known_url_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each result to a known listing where either URL contains the other."""
    matched_df = build_scoring_graph(spark, data_dir).results(Detail.LISTING)
    return matched_df.select("result_id", "n_matches", "src", "is_comp", "is_my_src")


def domain_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rank, rating and review count of rated results, per industry and domain."""
    return build_scoring_graph(spark, data_dir).domain_baselines


def result_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to the baseline for its industry and domain, defaulting to -1."""
    graph = build_scoring_graph(spark, data_dir, "sites", "domain_baselines")
    joined_df = baselines.with_baseline(
        graph.results(), graph.domain_baselines, graph.crawl
    )
    return joined_df.select("result_id", "is_src2", *baselines.BASELINE_NAMES.values())


def result_best_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top source on each result's domain, or the map service if its weight is higher."""
    results_df = build_scoring_graph(spark, data_dir, "weighted_domains").results(
        Detail.SOURCE
    )
    return results_df.select("result_id", "dom_src", "dom_wgt", "map_wgt", "top_src")


def source_match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each review-site result is to be the location's own listing."""
    graph = build_scoring_graph(spark, data_dir, "weighted_domains")
    stats_df = known_urls.location_source_stats(
        graph.table("location_urls"), graph.ratings
    )
    return matching.score_source_match(
        graph.results(Detail.SOURCE), stats_df, graph.site_sizes
    )


def score_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's effective weight, rating statistics and industry norms."""
    return build_scoring_graph(spark, data_dir).score_inputs


def enriched_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the denormalized result table with all match, flag and weight columns."""
    enriched_df = build_scoring_graph(spark, data_dir).enriched_results
    return publish(enriched_df, "enriched_results", output_dir)


def crawl_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results and distinct terms for every tenant, location and industry in the crawl."""
    graph = build_scoring_graph(spark, data_dir)
    return crawl_reports.coverage_counts(graph.table("search_results"), graph.sites)


def location_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct search terms crawled for each known location."""
    return build_scoring_graph(spark, data_dir).location_terms


def term_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each term's volume from its results and the search engine's reported hit counts."""
    return build_scoring_graph(spark, data_dir).term_volumes


def competitor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the search rankings of own and competitor listings, per location and source."""
    matched_df = build_scoring_graph(spark, data_dir).results(
        Detail.LISTING, copies=True
    )
    return crawl_reports.competitor_exposure(matched_df)


def approx_result_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the raw results, including approximate quartiles."""
    numeric_cols = [
        "result_rank",
        "subrank",
        "page",
        "indent_count",
        "total_search_count",
    ]
    return approximate_profile(
        read_table(spark, data_dir, "search_results"), numeric_cols
    )


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate location and term counts per domain to identify unrecorded review sites."""
    return crawl_reports.domain_reach(read_table(spark, data_dir, "search_results"))

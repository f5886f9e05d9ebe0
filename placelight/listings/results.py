"""Parse raw search results and enrich them with location, source and weight.

Functions that join take ``hot_key_detector``, which is built on the raw results. Detecting hot
keys there is much cheaper than recomputing the DataFrame being enriched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions import urls
from placelight.functions.numbers import flag, fill_null, scraped_number
from placelight.listings.locations import SITE_KEY, SITE_SLICE, SiteSlices, site_sizes
from placelight.operators.joins import can_broadcast, lookup
from placelight.operators.key_filter import KeyFilter
from placelight.operators.skew import KeyProbe
from placelight.settings import ScoringSettings

RATING_COLUMNS = [
    "num_ratings",
    "num_display_ratings",
    "overall_rating",
    "created_date",
]


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate results by ID. Duplicates are exact copies, and only used columns are shuffled.

    Passing the ``columns`` needed besides the ID lets Spark use hash instead of sort aggregation.
    Results already partitioned by `SiteSlices` are not shuffled again.
    """
    if columns:
        return results.select("result_id", *columns).distinct()
    if SITE_SLICE in results.columns:
        return results.dropDuplicates([SITE_SLICE, "result_id"])
    return results.dropDuplicates(["result_id"])


def lacks_stars() -> Column:
    """Return whether a raw result is a map result that has no rating and needs a stored one."""
    return (_is_map() == 1) & scraped_number(F.col("rating")).isNull()


def _is_map() -> Column:
    return flag(F.col("has_map") | F.col("map_link").isNotNull())


def clean_results(results: DataFrame) -> DataFrame:
    """Parse raw results and add their ``domain``."""
    return parse_results(results).withColumn("domain", urls.url_domain(F.col("url")))


def parse_results(results: DataFrame) -> DataFrame:
    """Add flags and parsed numbers, and fill nulls in ``has_map`` and ``indent_count``."""
    return results.withColumns(
        {
            "has_map": flag(F.col("has_map")),
            "is_map": _is_map(),
            "indent_count": fill_null("indent_count", 0),
            "rating_num": scraped_number(F.col("rating")),
            "reviews_num": scraped_number(F.col("review_link_text")),
        }
    )


def with_crawl_labels(results: DataFrame) -> DataFrame:
    """Add ``location_key`` (the site key as a string) and ``rating_raw`` (the displayed rating)."""
    tenant_id = F.col("tenant_id").cast("string")
    return results.withColumns(
        {
            "location_key": F.concat(tenant_id, F.lit("_"), "location_code"),
            "rating_raw": F.coalesce("rating", "review_link_text"),
        }
    )


def with_url_variants(results: DataFrame, settings: ScoringSettings) -> DataFrame:
    """Add URL variants (no scheme, no trailing slash, normalised), plus the host and domain."""
    url = F.trim("url")
    return (
        results.withColumn("url_noscheme", urls.strip_scheme(url))
        .withColumn("url_noslash", urls.strip_trailing_slash(url))
        .withColumn(
            "url_norm", urls.normalize_result_url(F.col("url"), settings.host_aliases)
        )
        .withColumn("host", urls.extract_host(F.col("url_noscheme")))
        .withColumn("domain", urls.extract_domain(F.col("host")))
    )


def with_site(
    results: DataFrame,
    sites: DataFrame,
    settings: ScoringSettings,
    partitioner: SiteSlices | None = None,
) -> DataFrame:
    """Join each result to its site and flag whether it is on the location's home page.

    Results already partitioned by ``partitioner`` are not shuffled again.
    """
    details = sites.drop("n_results")
    sizes = site_sizes(sites)
    if partitioner:
        joined = partitioner.join(results, details)
    else:
        joined = lookup(
            results,
            details,
            SITE_KEY,
            spread_by=["result_id"],
            nulls_equal=True,
            keys_like=sizes,
        )
    is_homepage = urls.is_homepage(F.col("url"), F.col("hp"), settings.host_aliases)
    return joined.withColumns(
        {
            "is_hp": flag(
                (F.col("hp_count") <= settings.max_homepage_sharers) & is_homepage
            ),
            "is_hp_domain": flag(F.col("hp_domain") == F.col("domain")),
        }
    )


def with_best_source(
    results: DataFrame,
    weights: DataFrame,
    hot_key_detector: KeyProbe,
    settings: ScoringSettings,
) -> DataFrame:
    """Add the domain's highest-weighted source, and ``top_src``: that source or the map source."""
    join_key = ["industry", "country", "domain"]
    weighted = lookup(
        results, weights, join_key, spread_by=["result_id"], keys_like=hot_key_detector
    ).withColumns(
        {
            "dom_src": fill_null("dom_src", ""),
            "dom_wgt": fill_null("dom_wgt", 0.0),
            "map_wgt": fill_null(
                F.when(F.col("is_map") == 1, F.col("map_domain_weight")), 0.0
            ),
        }
    )
    use_map_source = F.col("map_wgt") > F.col("dom_wgt")
    top_source = F.when(use_map_source, settings.map_source).otherwise(F.col("dom_src"))
    return weighted.withColumn("top_src", top_source)


def prefilter_by_source(
    raw_results: DataFrame, weights: DataFrame, included_sites: DataFrame
) -> DataFrame:
    """Keep results that get a ``top_src`` or are in ``included_sites``, with few false positives."""
    domain = urls.url_domain(F.col("url"))
    flagged = KeyFilter(weights.select("domain")).mark(raw_results, "on_source", domain)
    flagged = KeyFilter(included_sites.select(*SITE_KEY)).mark(flagged, "of_site")
    is_candidate = F.col("on_source") | F.col("of_site") | (_is_map() == 1)
    return flagged.filter(is_candidate).select(*raw_results.columns)


def prefilter_by_site_source(
    raw_results: DataFrame,
    weights: DataFrame,
    site_sources: DataFrame,
    settings: ScoringSettings,
) -> DataFrame:
    """Keep results whose site and ``top_src`` are in ``site_sources``, allowing false positives.

    Most domains map to the same source in every market. A result on such a domain can only get
    that source, the map source or none, so it can be filtered before the join to its site.
    """
    if not can_broadcast(weights):
        return raw_results
    domain_sources = (
        weights.filter(F.col("dom_src") != "")
        .groupBy("domain")
        .agg(
            F.when(F.min("dom_src") == F.max("dom_src"), F.min("dom_src")).alias(
                "sole_source"
            )
        )
    )
    flagged = raw_results.withColumn("domain", urls.url_domain(F.col("url")))
    flagged = flagged.join(F.broadcast(domain_sources), "domain", "left")
    key_filter = KeyFilter(site_sources.select(*SITE_KEY, "source_code"))
    candidate_sources = {
        "own": F.col("sole_source"),
        "map": F.lit(settings.map_source),
        "none": F.lit(""),
    }
    for name, source in candidate_sources.items():
        flagged = key_filter.mark(
            flagged, f"wants_{name}", *map(F.col, SITE_KEY), source
        )
    domain_may_match = (
        F.isnull("sole_source") | F.col("wants_own") | F.col("wants_none")
    )
    return flagged.filter(
        domain_may_match | (F.col("wants_map") & (_is_map() == 1))
    ).select(*raw_results.columns)


def with_url_ratings(
    results: DataFrame, ratings: DataFrame, hot_key_detector: KeyProbe
) -> DataFrame:
    """Add the current rating summary for each result's exact URL.

    Most URLs have no summary, and their results are not shuffled. If the ``lacks_stars`` column
    is present, only the few results it flags are joined.
    """
    join_options = {"spread_by": ["result_id"], "keys_like": hot_key_detector}
    if "lacks_stars" not in results.columns:
        return lookup(results, ratings, ["url"], few_match=True, **join_options)
    enriched = lookup(
        results.filter("lacks_stars").drop("lacks_stars"),
        ratings,
        ["url"],
        **join_options,
    )
    passthrough = results.filter("NOT lacks_stars").drop("lacks_stars")
    return passthrough.unionByName(enriched, allowMissingColumns=True)


def with_weight_and_ratings(results: DataFrame, source_weights: DataFrame) -> DataFrame:
    """Resolve the effective ``weight``, ``weight2`` and rating statistics by precedence.

    For a map result, the location's own map listings take precedence for the weight and counts.
    The exact URL's rating summary takes precedence for the rating and its date.
    """
    weights_by_src = source_weights.withColumnRenamed("source_code", "src")
    joined = lookup(
        results, weights_by_src, ["src", "industry", "country"], spread_by=["result_id"]
    )
    own_map = F.when(F.col("is_map") == 1, F.col("own_map"))
    map_first_cols = ["weight", "num_ratings", "num_display_ratings"]
    url_first_cols = ["overall_rating", "created_date"]
    return (
        joined.withColumns(
            {name: F.coalesce(own_map[name], name) for name in map_first_cols}
        )
        .withColumns({name: F.coalesce(name, own_map[name]) for name in url_first_cols})
        .withColumn("weight2", F.coalesce("weight", "avg_weight"))
        .drop("own_map")
    )


def with_industry_norms(results: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the industry's category and default review norms, taking the maximum of each."""
    norms = "average_star_rating characteristic_frequency ideal_review_num min_number_total_reviews"
    is_default = F.col("country") == "DEFAULT"
    industry_norms = thresholds.groupBy("industry").agg(
        F.max("category").alias("category"),
        *(F.max(F.when(is_default, F.col(name))).alias(name) for name in norms.split()),
    )
    return lookup(results, industry_norms, ["industry"], spread_by=["result_id"])


def domain_penalties(bad_domains: DataFrame) -> DataFrame:
    """Return one row per complaint domain, with its lowest (most severe) ``bad_value``."""
    return bad_domains.groupBy(F.col("domain_name").alias("domain")).agg(
        F.min("bad_value").alias("bad_value")
    )


def with_bad_domain(
    results: DataFrame, bad_domains: DataFrame, hot_key_detector: KeyProbe
) -> DataFrame:
    """Add ``is_bad_domain``, which flags results on a known complaint domain."""
    domain_flags = domain_penalties(bad_domains).select(
        "domain", F.lit(1).alias("is_bad_domain")
    )
    flagged = lookup(
        results,
        domain_flags,
        ["domain"],
        spread_by=["result_id"],
        keys_like=hot_key_detector,
    )
    return flagged.withColumn("is_bad_domain", fill_null("is_bad_domain", 0))


def prefilter_by_known_urls(
    raw_results: DataFrame, location_urls: DataFrame, sites: DataFrame
) -> DataFrame:
    """Keep results that match a listing URL or a home page as entered, with few false positives."""
    trimmed_url = urls.strip_trailing_slash(F.trim("url"))
    flagged = KeyFilter(location_urls.select("url")).mark(raw_results, "is_listing")
    flagged = KeyFilter(sites.select(F.trim("web").alias("web"))).mark(
        flagged, "is_home", trimmed_url
    )
    return flagged.filter("is_listing OR is_home").select(*raw_results.columns)


def shown_urls(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each raw URL in a known location's search results, with its ``best_rank``."""
    url_ranks = results.groupBy(*SITE_KEY, "url").agg(
        F.min("result_rank").alias("best_rank")
    )
    known_sites = sites.filter(F.col("location_id").isNotNull()).select(
        *SITE_KEY, "location_id", "web"
    )
    sizes = site_sizes(sites)
    joined = lookup(
        url_ranks,
        known_sites,
        SITE_KEY,
        spread_by=["url"],
        how="inner",
        keys_like=sizes,
    )
    is_homepage = urls.strip_trailing_slash(F.trim("url")) == F.trim("web")
    return joined.select(
        "location_id", "url", "best_rank", is_homepage.alias("is_typed_homepage")
    )

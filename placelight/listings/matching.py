"""Match search results to a location's known listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import flag, fill_null, snap_to_zero
from placelight.listings.known_urls import LISTING_KEY, OWN
from placelight.listings.locations import SITE_KEY, with_location_id
from placelight.operators.containment import containment_join
from placelight.operators.joins import lookup
from placelight.sources.scratch import materialize

# Shorter strings, such as "www" or "n/a", would be substrings of almost any URL.
MIN_URL_LENGTH = 4

_LINK_KEY = ["location_id", "url", "map_link"]


class ListingMatcher:
    """Matches results to their location's listings when either URL contains the other.

    A typical location has only a few listings. These are inlined as an array column on its site,
    so matching needs no extra shuffle. Locations with more than ``max_inline`` listings use the
    indexed containment join instead, which produces the same output.

    Args:
        raw_results: The raw results to be matched, or a superset of them.

    Attributes:
        sites: The sites with the ``listings`` array column that `match` expects in its input.
    """

    def __init__(
        self,
        location_urls: DataFrame,
        sites: DataFrame,
        raw_results: DataFrame,
        max_inline: int = 256,
    ):
        inline_urls = valid_urls = location_urls.filter(
            F.length("url") >= MIN_URL_LENGTH
        )
        listing_counts = valid_urls.groupBy("location_id").count()
        large_locations = listing_counts.filter(F.col("count") > max_inline).select(
            "location_id"
        )
        self._crawl = raw_results
        self._crowded_matches = None
        if not large_locations.isEmpty():
            large_locations = materialize(large_locations, "crowded_locations")
            inline_urls, indexed_urls = (
                lookup(
                    valid_urls,
                    large_locations,
                    ["location_id"],
                    spread_by=LISTING_KEY,
                    how=how,
                )
                for how in ("left_anti", "left_semi")
            )
            large_sites = materialize(
                sites.join(large_locations, "location_id"), "crowded_sites"
            )
            links = with_location_id(raw_results, large_sites, ["result_id"]).select(
                *_LINK_KEY
            )
            self._crowded_matches = _match_by_index(
                materialize(links.distinct(), "links"), indexed_urls
            )

        listings = F.sort_array(F.collect_set(_candidate_struct())).alias("listings")
        listings_by_location = inline_urls.groupBy("location_id").agg(listings)
        self.sites = lookup(
            sites, listings_by_location, ["location_id"], spread_by=SITE_KEY
        )

    def match(self, results: DataFrame) -> DataFrame:
        """Add ``n_matches``, ``is_my_src`` and the best match's ``src`` and ``is_comp``.

        Map link matches take precedence over URL matches, then longer listing URLs over shorter.
        """
        url, map_link = F.col("url"), F.col("map_link")
        url_matches = F.filter(
            "listings", lambda listing: _is_substring_match(listing, url)
        )
        all_matches = F.filter(
            "listings",
            lambda listing: _is_substring_match(listing, url)
            | _is_substring_match(listing, map_link),
        )
        # Most results have no map link, so skip the map link comparisons for them.
        matches = F.when(map_link.isNull(), url_matches).otherwise(all_matches)
        link_matches = F.when(
            map_link.isNotNull(),
            F.filter("hits", lambda listing: _is_substring_match(listing, map_link)),
        )
        matched = results.withColumn("hits", matches).withColumns(
            {
                "n_matches": fill_null(F.array_size("hits"), 0).cast("long"),
                "winner": F.coalesce(F.get(link_matches, 0), F.get("hits", 0)),
            }
        )
        if self._crowded_matches is not None:
            matched = self._with_crowded_matches(matched)
        has_match = F.col("n_matches") > 0
        return matched.withColumns(
            {
                "src": F.when(has_match, F.col("winner.source_code")).otherwise(""),
                "is_comp": F.when(has_match, F.col("winner.is_competitor")).otherwise(
                    ""
                ),
                "is_my_src": flag(has_match),
            }
        ).drop("listings", "hits", "winner")

    def _with_crowded_matches(self, results: DataFrame) -> DataFrame:
        joined = lookup(
            results,
            self._crowded_matches,
            _LINK_KEY,
            spread_by=["result_id"],
            nulls_equal=True,
            keys_like=self._crawl,
        )
        return joined.withColumns(
            {
                "n_matches": F.coalesce("n_indexed", "n_matches"),
                "winner": F.coalesce("best_indexed", "winner"),
            }
        ).drop("n_indexed", "best_indexed")


def _match_by_index(links: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the match count and best match for each distinct link that matches a listing.

    A short URL can be a substring of many listings and appear with many map links, so matches
    are counted separately per URL and per map link. Listings that match both would be counted
    twice; they are found by scanning only the smaller of the two match sets.
    """
    text_key = ["location_id", "text"]
    texts = links.select(
        "location_id", F.explode(F.array("url", "map_link")).alias("text")
    )
    pairs = containment_join(
        texts, listings, "location_id", "text", "url", MIN_URL_LENGTH
    )
    candidates = listings.distinct().select(
        "location_id", "url", _candidate_struct().alias("known")
    )
    matches = lookup(
        pairs, candidates, ["location_id", "url"], spread_by=["text"], how="inner"
    )
    matches = materialize(matches.select(*text_key, "known"), "listing_hits")
    stats_struct = F.struct(F.count("*").alias("n"), F.min("known").alias("best"))
    match_stats = materialize(
        matches.groupBy(*text_key).agg(stats_struct.alias("tally")), "listing_tallies"
    )

    for text_col in ("url", "map_link"):
        column_stats = match_stats.toDF("location_id", text_col, f"by_{text_col}")
        links = lookup(
            links, column_stats, ["location_id", text_col], spread_by=_LINK_KEY
        )
    n_url = F.col("by_url.n")
    n_link = F.col("by_map_link.n")
    links = materialize(links.filter(F.coalesce(n_url, n_link) > 0), "matched_links")

    probe_text = F.when(n_url <= n_link, F.col("url")).when(
        n_link < n_url, F.col("map_link")
    )
    matched_on_both = links.select(*_LINK_KEY, probe_text.alias("text")).dropna(
        subset="text"
    )
    probe_keys = matched_on_both.select(*text_key).distinct()
    probe_matches = lookup(
        matches, probe_keys, text_key, spread_by=["known"], how="left_semi"
    )
    overlap_counts = (
        lookup(
            matched_on_both, probe_matches, text_key, spread_by=_LINK_KEY, how="inner"
        )
        .filter(_is_substring_match(F.col("known"), F.col("url")))
        .filter(_is_substring_match(F.col("known"), F.col("map_link")))
        .groupBy(*_LINK_KEY)
        .count()
    )
    link_stats = links.join(overlap_counts, _LINK_KEY, "left").select(
        *_LINK_KEY,
        (fill_null(n_url, 0) + fill_null(n_link, 0) - fill_null("count", 0)).alias(
            "n_indexed"
        ),
        F.coalesce("by_map_link.best", "by_url.best").alias("best_indexed"),
    )
    return materialize(link_stats, "crowded_matches")


def _candidate_struct() -> Column:
    """Build a listing struct that sorts from most to least preferred, nulls last."""
    return F.struct(
        (-F.length("url")).alias("shortness"),
        "url",
        F.isnull("source_code").alias("no_source"),
        "source_code",
        F.isnull("is_competitor").alias("no_owner"),
        "is_competitor",
    )


def _is_substring_match(listing: Column, text: Column) -> Column:
    either_contains = text.contains(listing["url"]) | listing["url"].contains(text)
    return either_contains & (F.length(text) >= MIN_URL_LENGTH)


def score_source_match(
    results: DataFrame, source_stats: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Score how likely each result on a review site is to be the location's own listing.

    With one known listing, the score is 1 minus the rating difference, with a further 0.3 penalty
    unless the review counts agree within 15%. With several, the match is ambiguous and scores 0.5.
    """
    own_stats = source_stats.filter(F.col("is_competitor") == OWN).select(
        "location_id",
        F.col("source_code").alias("dom_src"),
        "ct",
        "avg_rating",
        "avg_num_ratings",
    )
    has_listing = F.col("ct").isNotNull()
    avg_reviews = F.col("avg_num_ratings")
    # Integer percentages keep the bounds exact: 1.15 * 20 is not 23 in floating point.
    counts_agree = (F.col("reviews_num") > F.floor(avg_reviews * 85 / 100)) & (
        F.col("reviews_num") < F.ceil(avg_reviews * 115 / 100)
    )
    rating_diff = F.abs(fill_null("rating_num", 0.0) - fill_null("avg_rating", 0.0) / 5)
    similarity = 1 - rating_diff - F.when(counts_agree, 0.0).otherwise(0.3)
    score = (
        F.when(F.col("ct") == 1, snap_to_zero(similarity))
        .when(has_listing, 0.5)
        .otherwise(0.0)
    )
    join_key = ["location_id", "dom_src"]
    return lookup(
        results, own_stats, join_key, spread_by=["result_id"], keys_like=sizes
    ).select(
        "result_id",
        fill_null("ct", 0).alias("sum_srcs"),
        F.when(has_listing, F.col("avg_rating")).otherwise(0.0).alias("src_rating"),
        F.when(has_listing, avg_reviews).otherwise(0.0).alias("src_revs"),
        score.alias("src_match_score"),
    )

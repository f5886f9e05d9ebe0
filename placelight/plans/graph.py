"""The stages of the scoring run and what each is built from."""

import enum
import functools
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.concurrency import run_in_parallel
from placelight.functions.urls import url_domain
from placelight.listings import (
    baselines,
    crawl_reports,
    gaps,
    known_urls,
    locations,
    results,
)
from placelight.listings import source_ranks as ranks
from placelight.listings.matching import ListingMatcher
from placelight.operators.joins import can_broadcast, materialize_for_size_estimate
from placelight.operators.key_filter import KeyFilter
from placelight.operators.skew import KeyProbe, cluster_by, has_oversized_key
from placelight.plans import layouts
from placelight.scoring import (
    SEARCH_COLUMNS,
    overview,
    searches,
    slots,
    suggestions,
    top_sources,
)
from placelight.settings import DEFAULT_SETTINGS, ScoringSettings
from placelight.sources.scratch import materialize

Build = Callable[[], DataFrame]
Store = Callable[[str, Build], DataFrame]


class Detail(enum.Flag):
    """What a step needs to know of each result. Effective weights and ratings take all the rest."""

    LOCATION = 0
    LISTING = enum.auto()
    SOURCE = enum.auto()
    RATINGS = enum.auto()
    ALL = LISTING | SOURCE | RATINGS


_STAGE_BY_DETAIL_LEVEL = {
    Detail.LISTING: "matcher",
    Detail.SOURCE: "weighted_domains",
    Detail.RATINGS: "ratings",
}


def store_in_scratch(name: str, build: Build) -> DataFrame:
    """The default way to store a stage: as an intermediate table of this application."""
    return materialize(build(), name)


def stage(definition: Callable) -> property:
    """Declare a stage: it is built at most once, when it is first asked for."""

    @functools.wraps(definition)
    def resolve(graph: "ScoringGraph"):
        return graph.resolve(definition.__name__, lambda: definition(graph))

    return property(resolve)


def summary_stage(definition: Callable) -> property:
    """Declare a stage that larger ones are joined to, often several times.

    Whenever its inputs are large it is stored, so that it is computed once and its own size
    decides on a broadcast.
    """

    @functools.wraps(definition)
    def measured(graph: "ScoringGraph") -> DataFrame:
        name = definition.__name__
        plan = definition(graph)
        return (
            plan if name in graph.stored else materialize_for_size_estimate(plan, name)
        )

    return stage(measured)


class ScoringGraph:
    """Every table of the scoring run as a property; asking for one builds only what it needs.

    A stage is a lazy plan unless it is named in ``stored``. Store those that the wanted output
    reads more than once. Stages may be asked for from several threads.

    Args:
        read: Returns a source table by name.
        stored: The stages to compute once and read back.
        store: How to do that, given a stage's name and a function that builds its plan.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        settings: ScoringSettings = DEFAULT_SETTINGS,
        stored: Collection[str] = (),
        store: Store = store_in_scratch,
    ):
        unknown = [name for name in stored if not hasattr(type(self), name)]
        if unknown:
            raise ValueError(f"Unknown stages: {', '.join(unknown)}")
        self.table = functools.cache(read)
        self.settings = settings
        self.stored = frozenset(stored)
        self._store = store
        self._outcomes: dict[str, Future] = {}
        self._locks = defaultdict(threading.Lock)

    def resolve(self, name: str, build: Callable):
        """A stage's value. The first thread to ask builds it; others share that, or its error."""
        with self._locks[name]:
            if name not in self._outcomes:
                outcome, stored = Future(), name in self.stored
                try:
                    outcome.set_result(self._store(name, build) if stored else build())
                except Exception as error:
                    outcome.set_exception(error)
                self._outcomes[name] = outcome
        return self._outcomes[name].result()

    def build(self, names: Iterable[str]) -> None:
        """Build stages side by side, so that independent jobs do not wait for one another."""
        spark = self.table("locations").sparkSession
        run_in_parallel(spark, lambda name: getattr(self, name), names)

    def over(self, raw: DataFrame, stored: Collection[str] = ()) -> "ScoringGraph":
        """The same stages, from the same tables but for other search results."""

        def read(name: str) -> DataFrame:
            return raw if name == "search_results" else self.table(name)

        return ScoringGraph(read, self.settings, stored)

    def only_for(
        self, wanted: DataFrame, stored: Collection[str] = ()
    ) -> "ScoringGraph":
        """The same stages for the results of some locations, whose scores depend on no others."""
        raw = self.table("search_results")
        sites = materialize_for_size_estimate(
            self.sites.join(wanted, "location_id", "left_semi"), "sites"
        )
        theirs = locations.with_location_id(raw, sites, ["result_id"]).select(
            *raw.columns
        )
        return self.over(materialize(theirs, "results"), stored)

    # Locations and their listings

    @summary_stage
    def profiles(self) -> DataFrame:
        """Locations of known tenants, with all their own and their derived columns."""
        return locations.profile_locations(
            self.table("locations"), self.table("tenants")
        )

    @stage
    def location_profile(self) -> DataFrame:
        return self.profiles.select(*layouts.LOCATION_PROFILE)

    @summary_stage
    def sites(self) -> DataFrame:
        """Every tenant and location code that was searched for, resolved to its location."""
        crawled = self.table("search_results")
        tenants = self.table("tenants")
        return locations.build_site_profiles(
            crawled, self.profiles, tenants, self.settings
        )

    @stage
    def site_sizes(self) -> DataFrame:
        return locations.site_sizes(self.sites)

    @stage
    def site_slices(self) -> locations.SiteSlices:
        return locations.SiteSlices(self.site_sizes)

    @stage
    def source_weights(self) -> DataFrame:
        return ranks.deduplicate_source_weights(self.table("source_weights"))

    @summary_stage
    def ratings(self) -> DataFrame:
        return known_urls.current_ratings(self.table("rating_summaries"))

    @summary_stage
    def listings(self) -> DataFrame:
        on_record = self.table("location_urls")
        return known_urls.build_weighted_listings(
            on_record, self.profiles, self.source_weights
        )

    @stage
    def domain_weights(self) -> DataFrame:
        return known_urls.domain_weights(self.listings)

    @summary_stage
    def weighted_domains(self) -> DataFrame:
        return known_urls.weighted_domains(self.domain_weights)

    @summary_stage
    def source_domain_counts(self) -> DataFrame:
        return known_urls.source_domain_counts(self.listings)

    @stage
    def map_listings(self) -> DataFrame:
        return known_urls.rated_map_listings(self.listings, self.ratings, self.settings)

    @stage
    def map_listing_stats(self) -> DataFrame:
        return known_urls.map_listing_stats(self.map_listings)

    @stage
    def matcher(self) -> ListingMatcher:
        return ListingMatcher(
            self.table("location_urls"), self.sites, self.table("search_results")
        )

    # Results

    @stage
    def crawl(self) -> KeyProbe:
        """The join keys of the raw results: the cheap place to look for hot ones."""
        domain = url_domain(F.col("url")).alias("domain")
        return KeyProbe(
            self.table("search_results").select(*SEARCH_COLUMNS, "url", domain)
        )

    def enrich(self, raw: DataFrame, detail: Detail = Detail.LOCATION) -> DataFrame:
        """Clean and locate raw results, and add the details that are asked for.

        All that depends on the location is gathered on the sites first, so however much is
        asked for, the results meet their location in one join.
        """
        sites = self._sites_with(detail)
        slices = self.site_slices if locations.SITE_SLICE in raw.columns else None
        rows = results.with_site(
            results.clean_results(raw), sites, self.settings, slices
        )
        if Detail.LISTING in detail:
            rows = self.matcher.match(rows)
        if Detail.SOURCE in detail:
            rows = results.with_best_source(
                rows, self.weighted_domains, self.crawl, self.settings
            )
        if detail is Detail.ALL:
            if "overall_rating" not in rows.columns:
                rows = results.with_url_ratings(rows, self.ratings, self.crawl)
            rows = results.with_weight_and_ratings(rows, self.source_weights)
        return rows

    def enrich_once(self, raw: DataFrame, detail: Detail) -> DataFrame:
        """`enrich` for each result once, however often it was delivered."""
        if self._gathers_by_site(detail):
            raw = self._by_site(raw, rated=detail is Detail.ALL)
        return self.enrich(results.deduplicate_results(raw), detail)

    def _gathers_by_site(self, detail: Detail) -> bool:
        """Whether the results must move to their sites, and whole searches can move together."""
        return (
            not can_broadcast(self._sites_with(detail)) and not self._has_hot_search()
        )

    def _has_hot_search(self) -> bool:
        return has_oversized_key(self.crawl.hot_keys(SEARCH_COLUMNS))

    def _by_site(self, raw: DataFrame, *, rated: bool) -> DataFrame:
        """Partition raw results by site. Ratings that take a shuffle are added before that."""
        if rated and not can_broadcast(self.ratings):
            raw = results.with_url_ratings(raw, self.ratings, self.crawl)
        return self.site_slices.partition(raw, together=SEARCH_COLUMNS)

    def _sites_with(self, detail: Detail) -> DataFrame:
        return self.resolve(f"sites for {detail}", lambda: self._sites_for(detail))

    def _sites_for(self, detail: Detail) -> DataFrame:
        if detail is Detail.LOCATION:
            return self.sites
        self.build(
            name for part, name in _STAGE_BY_DETAIL_LEVEL.items() if part in detail
        )
        sites = self.matcher.sites if Detail.LISTING in detail else self.sites
        if Detail.SOURCE in detail:
            sites = known_urls.with_map_domain_weight(
                sites, self.weighted_domains, self.settings
            )
        if detail is Detail.ALL:
            sites = known_urls.with_own_map(sites, self.map_listing_stats)
        return materialize_for_size_estimate(sites, "site_details")

    def results(
        self, detail: Detail = Detail.LOCATION, *, copies: bool = False
    ) -> DataFrame:
        """The results with at least these details; from the wide table if that is stored.

        Removing copies takes a shuffle. Steps that keep few rows allow ``copies`` here, and pass
        what they keep to `without_copies`.
        """
        if "enriched" in self.stored:
            return self.enriched
        raw = self.table("search_results")
        return self.enrich(raw, detail) if copies else self.enrich_once(raw, detail)

    def without_copies(self, rows: DataFrame) -> DataFrame:
        """Rows taken from `results`, each once. Those of the wide table already are."""
        return rows if "enriched" in self.stored else results.deduplicate_results(rows)

    @stage
    def enriched(self) -> DataFrame:
        """The wide result table: every match, flag and weight on one row."""
        raw = self.table("search_results")
        if self._gathers_by_site(Detail.ALL):
            marked = slots.mark_first_crawls_without_shuffle(
                self._by_site(raw, rated=True)
            )
        elif self._has_hot_search():
            marked = slots.mark_first_crawls(raw)
        else:
            marked = slots.mark_first_crawls_without_shuffle(self.by_search(raw))
        return self.enrich(marked, Detail.ALL).select(*layouts.ENRICHED_STAGE)

    @stage
    def enriched_results(self) -> DataFrame:
        rows = self.results(Detail.ALL)
        flagged = results.with_bad_domain(rows, self.table("bad_domains"), self.crawl)
        return flagged.select(*layouts.ENRICHED_RESULTS)

    @stage
    def flagged_results(self) -> DataFrame:
        """Results with their listing match and whether they lie on a complaint site."""
        matched = self.results(Detail.LISTING)
        return results.with_bad_domain(matched, self.table("bad_domains"), self.crawl)

    @stage
    def score_inputs(self) -> DataFrame:
        rows = self.results(Detail.ALL)
        norms = self.table("industry_thresholds")
        return results.with_industry_norms(rows, norms).select(*layouts.SCORE_INPUTS)

    @summary_stage
    def domain_baselines(self) -> DataFrame:
        rated = baselines.rated_results(self.results(copies=True))
        return baselines.domain_baselines(self.without_copies(rated))

    # Records against searches

    @stage
    def shown_urls(self) -> DataFrame:
        """What searches showed of each location's listings and home page; it may hold more."""
        raw = self.table("search_results")
        if not can_broadcast(raw):
            raw = results.prefilter_by_known_urls(
                raw, self.table("location_urls"), self.sites
            )
        return results.shown_urls(raw, self.sites)

    @stage
    def known_url_profile(self) -> DataFrame:
        rated = known_urls.with_ratings(
            self.listings, self.ratings, self.table("location_urls")
        )
        profile = known_urls.with_search_presence(rated, self.shown_urls)
        return profile.select(*layouts.KNOWN_URL_PROFILE)

    @stage
    def unshown_listings(self) -> DataFrame:
        on_record = self.table("location_urls")
        return gaps.missing_listings(
            self.known_url_profile, self.sites, on_record, self.settings
        )

    @stage
    def missing_homepages(self) -> DataFrame:
        return gaps.missing_homepages(self.sites, self.shown_urls)

    @stage
    def sightings(self) -> DataFrame:
        matched = self.results(Detail.LISTING, copies=True)
        based = baselines.with_baseline(matched, self.domain_baselines, self.crawl)
        return gaps.review_site_observations(based)

    @stage
    def recorded_listings(self) -> DataFrame:
        on_record = self.table("location_urls")
        owners = self.table("locations")
        return gaps.recorded_listings(on_record, owners, self.ratings, self.sites)

    @stage
    def url_reconciliation(self) -> DataFrame:
        return gaps.reconcile_urls(self.recorded_listings, self.sightings)

    # Scores

    def by_search(self, rows: DataFrame) -> DataFrame:
        """Partition rows so that merging repeats and both roll-ups need no shuffle of their own."""
        return cluster_by(rows, SEARCH_COLUMNS, self.crawl.hot_keys(SEARCH_COLUMNS))

    def slots_to_score_of(self, raw: DataFrame) -> DataFrame:
        """One slot for each distinct result among some raw ones.

        Scores use a stored rating only where the map shows none. So if ratings are too many to be
        broadcast, the other slots go without, which spares them a shuffle.
        """
        self.build(_STAGE_BY_DETAIL_LEVEL.values())
        return self._slots_of(raw, all_rated=can_broadcast(self.ratings))

    def _slots_of(self, raw: DataFrame, all_rated: bool) -> DataFrame:
        if not self._gathers_by_site(Detail.ALL):
            merged = slots.deduplicate_crawls(self.by_search(raw))
        elif all_rated:
            marked = slots.mark_first_crawls_without_shuffle(
                self._by_site(raw, rated=True)
            )
            merged = marked.filter("is_first_crawl")
        else:
            merged = slots.deduplicate_crawls(self._by_site(raw, rated=False))
        merged = merged.drop("lacks_stars") if all_rated else merged
        return slots.found_slots(self.enrich(merged, Detail.ALL))

    @stage
    def found_slots(self) -> DataFrame:
        if "enriched" in self.stored:
            return slots.found_slots(self.enriched.filter("is_first_crawl"))
        return self._slots_of(self.table("search_results"), all_rated=True)

    @stage
    def slots_to_score(self) -> DataFrame:
        if self.stored & {"enriched", "found_slots"}:
            return self.found_slots
        return self.slots_to_score_of(self.table("search_results"))

    def _with_missing_slots(self, found: DataFrame) -> DataFrame:
        missing = self.unshown_listings, self.missing_homepages
        return slots.union_slots(found, *missing, self.settings)

    @stage
    def slot_union(self) -> DataFrame:
        return self._with_missing_slots(self.found_slots)

    def weigh(self, rows: DataFrame) -> DataFrame:
        """Slots with their weights."""
        return slots.add_slot_weights(rows, self.table("position_weights"))

    def score(self, rows: DataFrame) -> DataFrame:
        """Slots with their weights and scores."""
        return slots.score_slots(self.weigh(rows), self.table("bad_domains"))

    @stage
    def slot_scores(self) -> DataFrame:
        is_stored = "slot_union" in self.stored
        rows = (
            self.slot_union
            if is_stored
            else self._with_missing_slots(self.slots_to_score)
        )
        return self.score(rows).select(*layouts.SLOT_SCORES)

    def domains_of(self, found: DataFrame) -> DataFrame:
        """Scores per search and domain. Missing slots have rank -1, so only found ones count."""
        return searches.score_domains(self.score(self.by_search(found)))

    def searches_of(self, domains: DataFrame) -> DataFrame:
        """Each search with its totals and its points."""
        totals = searches.aggregate_search_totals(domains)
        owners = self.table("locations")
        return searches.score_searches(totals, owners, self.site_sizes, self.settings)

    @stage
    def domain_scores(self) -> DataFrame:
        return self.domains_of(self.slots_to_score)

    @stage
    def searches(self) -> DataFrame:
        return self.searches_of(self.domain_scores)

    @stage
    def search_scores(self) -> DataFrame:
        return self.searches.select(*layouts.SEARCH_SCORES)

    @stage
    def best(self) -> DataFrame:
        """The best searches, with all the columns of `searches`."""
        return searches.best_searches(self.searches)

    @stage
    def best_searches(self) -> DataFrame:
        return self.best.select(*layouts.BEST_SEARCHES)

    # Sources and suggestions

    @stage
    def industry_source_ranks(self) -> DataFrame:
        return ranks.rank_industry_sources(self.source_weights, self.settings)

    @stage
    def location_industry_sources(self) -> DataFrame:
        return ranks.location_industry_sources(
            self.profiles, self.industry_source_ranks
        )

    @stage
    def location_source_ranks(self) -> DataFrame:
        weights = self.table("location_source_weights")
        owners = self.table("locations")
        return ranks.rank_location_sources(weights, owners, self.settings)

    @stage
    def source_coverage(self) -> DataFrame:
        on_record = self.table("location_urls")
        return ranks.source_coverage(
            self.location_source_ranks, on_record, self.ratings
        )

    @stage
    def lacking_sources(self) -> DataFrame:
        return ranks.lacking_sources(
            self.location_source_ranks, self.table("location_urls")
        )

    @stage
    def best_results(self) -> DataFrame:
        best = materialize_for_size_estimate(
            self.best.select("location_id", "tenant_id", *SEARCH_COLUMNS), "best"
        )
        if "enriched" in self.stored or can_broadcast(self.sites):
            located = self.results(copies=True)
            chosen = suggestions.filter_results_by_searches(
                located, best, self.site_sizes
            )
            return self.without_copies(chosen)
        raw = KeyFilter(best.drop("location_id")).keep(self.table("search_results"))
        located = self.enrich_once(raw, Detail.LOCATION)
        return suggestions.filter_results_by_searches(located, best, self.site_sizes)

    @stage
    def source_suggestions(self) -> DataFrame:
        domains = self.source_domain_counts
        return suggestions.suggest_sources(
            self.best_results, self.lacking_sources, domains
        )

    @stage
    def map_suggestions(self) -> DataFrame:
        lacking = self.lacking_sources
        return suggestions.suggest_map_listings(
            self.best_results, lacking, self.settings
        )

    @stage
    def homepage_suggestions(self) -> DataFrame:
        found = suggestions.suggest_homepages(
            self.best, self.domain_scores, self.found_slots
        )
        return found.orderBy(
            F.desc("max_hp_score"), "tenant_id", "location_id", "result_id"
        )

    # The dashboard

    @summary_stage
    def location_terms(self) -> DataFrame:
        return crawl_reports.location_terms(self.table("search_results"), self.sites)

    @summary_stage
    def leading_sources(self) -> DataFrame:
        on_record = self.table("location_urls")
        if "source_coverage" in self.stored or can_broadcast(on_record):
            return top_sources.leading_sources(self.source_coverage)
        top = materialize(
            top_sources.leading_ranks(self.location_source_ranks), "leading_ranks"
        )
        theirs = KeyFilter(top.select(*ranks.SOURCE_KEY)).keep(on_record)
        return top_sources.leading_sources(
            ranks.source_coverage(top, theirs, self.ratings)
        )

    @stage
    def source_hits(self) -> DataFrame:
        top = self.leading_sources
        detail = Detail.LISTING | Detail.SOURCE
        if "enriched" in self.stored or can_broadcast(self._sites_with(detail)):
            attributed = self.results(detail, copies=True)
            return self.without_copies(
                top_sources.source_hits(top, attributed, self.site_sizes)
            )
        sites = self.sites.select(*locations.SITE_KEY, "location_id")
        wanted = sites.join(top.select(*ranks.SOURCE_KEY).distinct(), "location_id")
        wanted = materialize(wanted, "wanted_sources")
        # Results without a source have the empty code, and so are hits of a source of that name.
        unnamed = wanted.filter(F.col("source_code") == "")
        raw = results.prefilter_by_source(
            self.table("search_results"), self.weighted_domains, unnamed
        )
        raw = results.prefilter_by_site_source(
            raw, self.weighted_domains, wanted, self.settings
        )
        return top_sources.source_hits(
            top, self.enrich_once(raw, detail), self.site_sizes
        )

    def _top_source_inputs(self) -> tuple[DataFrame, ...]:
        return (
            self.leading_sources,
            self.location_terms,
            self.source_hits,
            self.site_sizes,
        )

    @stage
    def top_source_results(self) -> DataFrame:
        return top_sources.top_source_results(*self._top_source_inputs())

    @stage
    def top_source_summary(self) -> DataFrame:
        return top_sources.summarize_top_sources(*self._top_source_inputs())

    @stage
    def top_source_best_results(self) -> DataFrame:
        return top_sources.get_best_ranked_results(*self._top_source_inputs())

    @stage
    def top_sources_side_by_side(self) -> DataFrame:
        return top_sources.pivot_top_sources(self.top_source_summary)

    @stage
    def page_summary(self) -> DataFrame:
        return overview.summarize_pages(self.flagged_results, self.settings)

    @stage
    def term_volumes(self) -> DataFrame:
        if "enriched" in self.stored:
            return crawl_reports.term_volumes(self.enriched)
        raw = self.table("search_results")
        return crawl_reports.term_volumes(
            results.deduplicate_results(raw, "term", "total_search_count")
        )

    @stage
    def location_overview(self) -> DataFrame:
        """Sorted for the dashboard; the trailing keys let the sort split into even ranges."""
        details = self.page_summary, self.top_sources_side_by_side, self.term_volumes
        rows = overview.location_overview(self.best, *details, self.profiles)
        order = [
            F.desc("search_term_type"),
            F.desc("broad_term"),
            "location_id",
            "term",
        ]
        return rows.select(*layouts.LOCATION_OVERVIEW).orderBy(*order)

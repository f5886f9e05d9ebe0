"""Incremental updates of stored scores."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.numbers import flag
from placelight.functions.vectors import array_literal
from placelight.listings.locations import SITE_KEY
from placelight.operators.joins import null_safe_join, lookup
from placelight.operators.key_filter import KeyFilter
from placelight.plans import layouts
from placelight.plans.graph import ScoringGraph
from placelight.scoring import SEARCH_KEY, SEARCH_COLUMNS
from placelight.scoring.searches import blend_scores
from placelight.settings import DEFAULT_SETTINGS, ScoringSettings
from placelight.sources.scratch import materialize
from placelight.sources.versioned import VERSION_COLUMN, VersionedTable


def update_scores(
    scores_table: VersionedTable, graph: ScoringGraph, initial_load_cutoff: date
) -> None:
    """Incrementally upsert scores, keyed by `SEARCH_KEY`, to cover all loaded results.

    Each write records the number of processed results per load hour. The increment is the hours
    whose count has changed since, so late-arriving data is picked up even if its timestamp is
    earlier than data already processed. A run without new results is a no-op.

    Args:
        graph: The scoring graph over both existing and new results.
        initial_load_cutoff: An empty table is initialized from the results loaded before this date.
    """
    results_df = graph.table("search_results")
    load_hour = _load_hour()
    loaded_counts = {
        hour.isoformat(): count
        for hour, count in results_df.groupBy(load_hour).count().collect()
        if hour
    }
    if scores_table.version() is None:
        cutoff = datetime.combine(initial_load_cutoff, time()).isoformat()
        initial_results_df = results_df.filter(
            F.col("loaded_at") < _timestamp_literal(cutoff)
        )
        initial_scores_df = _score(graph, graph.slots_to_score_of(initial_results_df))
        processed_counts = {
            hour: count for hour, count in loaded_counts.items() if hour < cutoff
        }
        scores_table.replace(
            initial_scores_df.withColumn("change_kind", F.lit("inserted")),
            0,
            processed_counts,
        )
    processed_counts = scores_table.notes()
    changed_hours = [
        hour
        for hour, count in loaded_counts.items()
        if processed_counts.get(hour) != count
    ]
    if changed_hours:
        is_new = (
            F.col("loaded_at") >= _timestamp_literal(min(changed_hours))
        ) & F.array_contains(
            array_literal(changed_hours, "string").cast("array<timestamp_ntz>"),
            load_hour,
        )
        scores_table.add(
            _recompute_affected_scores(scores_table, graph, is_new),
            scores_table.version() + 1,
            loaded_counts,
        )


def _load_hour() -> Column:
    midnight = F.col("loaded_at").cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour("loaded_at"))


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _recompute_affected_scores(
    scores_table: VersionedTable, graph: ScoringGraph, is_new: Column
) -> DataFrame:
    """Rescore the searches that gain a slot from new results, using all of their results."""
    results_df = graph.table("search_results")
    new_results_df = results_df.filter(is_new & (F.col("result_rank") >= 0))
    search_keys_df = new_results_df.select(*SITE_KEY, *SEARCH_COLUMNS).distinct()
    sites_df = graph.sites.select(*SITE_KEY, "location_id", "industry")
    increment_df = lookup(
        search_keys_df,
        sites_df,
        SITE_KEY,
        spread_by=SEARCH_COLUMNS,
        nulls_equal=True,
        keys_like=graph.site_sizes,
    )
    affected_keys_df = materialize(
        increment_df.select(*SEARCH_KEY).distinct(), "touched_searches"
    )
    # The scan skips older files, and filtering on term and date drops most other rows before the site join.
    min_search_date = affected_keys_df.agg(F.min("search_date")).first()[0]
    recent_df = results_df.filter(
        F.isnull("search_date") | (F.col("search_date") >= F.lit(min_search_date))
    )
    candidate_slots_df = graph.slots_to_score_of(
        KeyFilter(affected_keys_df.select(*SEARCH_COLUMNS)).keep(recent_df)
    )
    join_options = {"how": "left_semi", "nulls_equal": True, "keys_like": graph.crawl}
    affected_slots_df = lookup(
        candidate_slots_df,
        affected_keys_df,
        SEARCH_KEY,
        spread_by=["result_id"],
        **join_options
    )

    existing_keys_df = scores_table.read().select(
        *SEARCH_KEY, F.lit("updated").alias("change_kind")
    )
    changes_df = null_safe_join(
        _score(graph, affected_slots_df), existing_keys_df, SEARCH_KEY, "left"
    )
    return changes_df.fillna({"change_kind": "inserted"})


def _score(graph: ScoringGraph, slots: DataFrame) -> DataFrame:
    return graph.searches_of(graph.domains_of(slots)).select(*layouts.SEARCH_SCORES)


def scores_with_changes(scores_table: VersionedTable) -> DataFrame:
    """Return the stored scores, with ``change_kind`` showing the latest increment's effect on each."""
    is_latest = F.col(VERSION_COLUMN) == max(scores_table.version(), 1)
    change_kind = F.when(is_latest, F.col("change_kind")).otherwise("kept")
    return (
        scores_table.read_with_versions()
        .withColumn("change_kind", change_kind)
        .drop(VERSION_COLUMN)
    )


def merge_search_scores(
    location_scores_table: VersionedTable,
    best_searches_df: DataFrame,
    version: int,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> None:
    """Blend each location's best search score into its stored ``rep_score``.

    If either score is missing, ``rep_score`` is unchanged. ``version`` identifies the merge,
    making it idempotent. Each row also records its input scores.
    """
    old_score = F.col("old_score")
    serp_score = F.col("serp_score")
    blended_score = blend_scores(old_score, serp_score / 1000, settings)
    max_scores_df = best_searches_df.groupBy("location_id").agg(
        F.max(serp_score).alias("serp_score")
    )
    merged_df = (
        location_scores_table.read()
        .select("location_id", F.col("rep_score").alias("old_score"))
        .join(max_scores_df, "location_id", "left")
        .withColumns(
            {
                "rep_score": F.coalesce(blended_score, old_score),
                "updated": flag(blended_score.isNotNull()),
            }
        )
    )
    location_scores_table.replace(merged_df, version)

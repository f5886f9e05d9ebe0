"""Queries that run a job over the warehouse and return its stored output."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.listings.locations import lookup_country
from placelight.operators.joins import update_from
from placelight.operators.profile import column_counts
from placelight.plans import score_updates
from placelight.plans.key_audit import audit_keys
from placelight.plans.scoring_job import EXTRA_TABLES, ScoringJob
from placelight.queries.common import build_scoring_graph, read_table
from placelight.queries.scores import best_searches
from placelight.scoring import SEARCH_KEY
from placelight.settings import DEFAULT_SETTINGS
from placelight.sources.files import join_path
from placelight.sources.scratch import resolve_output_folder
from placelight.sources.stages import StageStore
from placelight.sources.versioned import VersionedTable, upsert_by
from placelight.sources.warehouse import Warehouse, snapshot


def search_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_SETTINGS.as_of,
) -> DataFrame:
    """Run or resume the full scoring job and summarize each best search from its output tables."""
    settings = replace(DEFAULT_SETTINGS, as_of=as_of)
    job = ScoringJob(
        Warehouse(spark, data_dir), resolve_output_folder(spark, output_dir), settings
    )
    job.run()
    return job.summary()


def warehouse_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mirror: Warehouse | None = None,
    extras: Sequence[str] = EXTRA_TABLES,
    as_of: date = DEFAULT_SETTINGS.as_of,
) -> DataFrame:
    """Run scoring with extra reports, mirror the output to a warehouse, and return load metrics.

    ``mirror`` defaults to ORC tables in the ``warehouse`` subdirectory of the output directory.
    """
    output_path = resolve_output_folder(spark, output_dir)
    settings = replace(DEFAULT_SETTINGS, as_of=as_of)
    mirror = mirror or Warehouse(spark, join_path(output_path, "warehouse"), "orc")
    job = ScoringJob(
        Warehouse(spark, data_dir), output_path, settings, mirror=mirror, extras=extras
    )
    job.run()
    return job.delivery_report()


def warehouse_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    **source_options: str,
) -> DataFrame:
    """Snapshot the scoring source tables and return row, null and value counts per column."""
    source = Warehouse(spark, data_dir, source_format, source_options)
    snapshots = snapshot(source, resolve_output_folder(spark, output_dir))
    count_dfs = (
        column_counts(snapshot_df).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, snapshot_df in snapshots.items()
    )
    return reduce(DataFrame.union, count_dfs)


def source_key_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the join keys used in scoring and quarantine the rows that fail."""
    return audit_keys(
        Warehouse(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def stage_create_update_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in each location's industry and country by updating a materialized stage."""
    locations_df, tenants_df = (
        read_table(spark, data_dir, name) for name in ("locations", "tenants")
    )
    stages = StageStore(spark)
    stages.create(
        "markets",
        locations_df.select("location_id", "tenant_id", "industry", "country"),
    )
    stages.create(
        "defaults", tenants_df.withColumnRenamed("industry", "fallback"), stored=False
    )

    def fill_missing_industry(markets_df: DataFrame) -> DataFrame:
        updates = {"industry": F.coalesce("industry", "fallback")}
        defaults_df = stages["defaults"]
        return update_from(
            markets_df, defaults_df, ["tenant_id"], updates, spread_by=["location_id"]
        )

    stages.update("markets", fill_missing_industry)
    stages.drop("defaults")
    stages.set_column("markets", "country", lookup_country(F.col("country")))
    # drop() is idempotent, like DROP TABLE IF EXISTS, so the final cleanup can safely repeat it.
    stages.drop("defaults")
    return stages["markets"]


def incremental_score_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 2, 12),
) -> DataFrame:
    """Score the data loaded before ``cutoff``, then upsert the searches affected by later loads.

    Rerunning with the same ``output_dir`` upserts only the data loaded since the previous run.
    """
    graph = build_scoring_graph(
        spark, data_dir, "sites", "ratings", "weighted_domains", "map_listing_stats"
    )
    path = join_path(resolve_output_folder(spark, output_dir), "current_search_scores")
    scores_table = VersionedTable(spark, path, upsert_by(SEARCH_KEY))
    score_updates.update_scores(scores_table, graph, cutoff)
    value_cols = ["num_results", "tot_score", "serp_score", "change_kind"]
    return score_updates.scores_with_changes(scores_table).select(
        *SEARCH_KEY, *value_cols
    )


def blended_score_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_SETTINGS.as_of,
) -> DataFrame:
    """Merge each location's search score into its stored overall score, once per ``as_of``."""
    path = join_path(resolve_output_folder(spark, output_dir), "overall_scores")
    scores_table = VersionedTable(spark, path)
    locations_df = read_table(spark, data_dir, "locations")
    scores_table.replace(locations_df.select("location_id", "rep_score"), version=0)
    version = _date_to_version(as_of)
    if not scores_table.has_reached(version):
        score_updates.merge_search_scores(
            scores_table, best_searches(spark, data_dir), version
        )
    return scores_table.read()


def _date_to_version(as_of: date) -> int:
    return int(f"{as_of:%Y%m%d}")

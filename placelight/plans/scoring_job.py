"""The end-to-end scoring job: snapshot the sources, score every search and publish the tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.concurrency import run_in_parallel
from placelight.operators.joins import null_safe_join
from placelight.operators.profile import column_totals
from placelight.plans.graph import Build, ScoringGraph
from placelight.plans.run_log import RunLog
from placelight.scoring import DATED_TERM_KEY
from placelight.settings import DEFAULT_SETTINGS, ScoringSettings
from placelight.sources.files import join_path
from placelight.sources.schemas import SCORING_TABLES
from placelight.sources.scratch import RunFolder, temporary_tables
from placelight.sources.warehouse import (
    COMPRESSION_OPTIONS,
    Warehouse,
    validate_snapshot_destination,
    snapshot,
)

logger = logging.getLogger(__name__)

# In dependency order: no table depends on a later one.
PUBLISHED_TABLES = (
    "location_profile",
    "known_url_profile",
    "domain_baselines",
    "score_inputs",
    "url_reconciliation",
    "slot_union",
    "slot_scores",
    "domain_scores",
    "search_scores",
    "best_searches",
    "homepage_suggestions",
    "source_suggestions",
    "map_suggestions",
    "location_industry_sources",
    "page_summary",
    "top_source_best_results",
    "location_overview",
)

# Optional reports, published only on request.
EXTRA_TABLES = (
    "term_volumes",
    "location_source_ranks",
    "industry_source_ranks",
    "source_coverage",
    "top_source_summary",
)

# Stages with multiple consumers. They are materialized for the duration of the run, then dropped.
HELPER_STAGES = (
    "profiles",
    "sites",
    "ratings",
    "listings",
    "weighted_domains",
    "shown_urls",
    "enriched",
    "recorded_listings",
    "sightings",
    "searches",
    "best",
    "best_results",
    "location_source_ranks",
    "leading_sources",
    "source_hits",
)

_SUGGESTION_COUNTS = {
    "n_homepage": "homepage_suggestions",
    "n_source": "source_suggestions",
    "n_map": "map_suggestions",
}


class ScoringJob:
    """Scores the searches in ``source`` and publishes `PUBLISHED_TABLES` under ``output_dir``.

    Restarting an interrupted job with the same source and settings reuses the snapshots and
    all completed stages. Running it again after a complete run performs a full refresh.

    Args:
        mirror: A secondary destination, such as a database, for a copy of each published table.
        extras: Tables from `EXTRA_TABLES` to publish as well.
        resume: Set to False to start a new run even if the last one is incomplete.
    """

    def __init__(
        self,
        source: Warehouse,
        output_dir: str,
        settings: ScoringSettings = DEFAULT_SETTINGS,
        *,
        mirror: Warehouse | None = None,
        extras: Sequence[str] = (),
        resume: bool = True,
    ):
        unknown_tables = [name for name in extras if name not in EXTRA_TABLES]
        if unknown_tables:
            raise ValueError(f"Unknown extra tables: {', '.join(unknown_tables)}")
        self._spark = source.spark
        self._source = source
        self._settings = settings
        self._mirror = mirror
        self._resume = resume
        self._log_dir = join_path(output_dir, "_runs")
        self.tables = (
            *PUBLISHED_TABLES,
            *(name for name in EXTRA_TABLES if name in extras),
        )
        self.published = Warehouse(
            self._spark, str(output_dir), options=COMPRESSION_OPTIONS
        )
        self.snapshots = Warehouse(self._spark, join_path(output_dir, "snapshots"))

    def run(self, stop_after: str | None = None) -> None:
        """Publish all tables, or stop after the ``stop_after`` table and leave the run resumable."""
        validate_snapshot_destination(self._source, self.snapshots.root)
        end_index = self.tables.index(stop_after) + 1 if stop_after else None
        mirror_fingerprint = self._mirror and self._mirror.fingerprint()
        parameters = f"{self._source.fingerprint()}\n{mirror_fingerprint}\n{self._settings}\n{self.tables}\n"
        run_log = RunLog(self._spark, self._log_dir, parameters, self._resume)
        run_folder = RunFolder(self._spark, run_log.run_id)
        self._take_snapshots(run_log)

        graph = ScoringGraph(
            self.snapshots.read,
            self._settings,
            stored=self.tables + HELPER_STAGES,
            store=lambda name, build: self._store(name, build, run_log, run_folder),
        )
        with temporary_tables():
            graph.build(self.tables[:end_index])
        if stop_after is None:
            run_folder.discard()
            run_log.finish()

    def summary(self) -> DataFrame:
        """Return each published best search with its warnings and suggestion counts."""
        read = self.published.read
        summary_df = read("best_searches").select(
            *DATED_TERM_KEY, "serp_score", "new_rep_score"
        )
        warning_columns = ["broad_term", "bad_term", "src1", "src2"]
        detail_dfs = [
            read("location_overview").select(*DATED_TERM_KEY, *warning_columns)
        ]
        for count_column, table_name in _SUGGESTION_COUNTS.items():
            detail_dfs.append(
                read(table_name)
                .groupBy(*DATED_TERM_KEY)
                .agg(F.count("*").alias(count_column))
            )
        for detail_df in detail_dfs:
            summary_df = null_safe_join(summary_df, detail_df, DATED_TERM_KEY, "left")
        return summary_df.fillna(0, list(_SUGGESTION_COUNTS))

    def table_sizes(self) -> DataFrame:
        """Return each published table's row count and, where present, distinct ``location_id`` count."""
        sizes_df = None
        for name, df in run_in_parallel(
            self._spark, self.published.read, self.tables
        ).items():
            has_location_id = "location_id" in df.columns
            location_count = (
                F.count_distinct("location_id") if has_location_id else F.lit(None)
            )
            table_size_df = df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                location_count.cast("long").alias("n_locations"),
            )
            sizes_df = (
                table_size_df if sizes_df is None else sizes_df.union(table_size_df)
            )
        return sizes_df

    def delivery_report(self) -> DataFrame:
        """Return each column's row count, null count and absolute sum, read from the mirror if set."""
        delivered_dfs = run_in_parallel(
            self._spark, (self._mirror or self.published).read, self.tables
        )
        totals_dfs = (
            column_totals(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in delivered_dfs.items()
        )
        return reduce(DataFrame.union, totals_dfs)

    def _take_snapshots(self, run_log: RunLog) -> None:
        def record_snapshot(name: str) -> None:
            run_log.record(f"snapshot-{name}", self.snapshots.address(name))

        pending_tables = [
            name
            for name in SCORING_TABLES
            if not run_log.stage_path(f"snapshot-{name}")
        ]
        snapshot(self._source, self.snapshots.root, pending_tables, record_snapshot)

    def _store(
        self, name: str, build: Build, run_log: RunLog, run_folder: RunFolder
    ) -> DataFrame:
        path = run_log.stage_path(name)
        if path:
            logger.info("Keeping finished stage %s at %s", name, path)
            return self._spark.read.parquet(path)
        stage_df = build()
        self._spark.sparkContext.setJobDescription(name)
        if name in self.tables:
            materialized_df = self.published.publish(name, stage_df)
            path = self.published.address(name)
            if self._mirror:
                self._mirror.publish(name, materialized_df)
        else:
            path = run_folder.store(stage_df, name)
            materialized_df = self._spark.read.schema(stage_df.schema).parquet(path)
        run_log.record(name, path)
        logger.info("Finished stage %s", name)
        return materialized_df

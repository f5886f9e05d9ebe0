"""Streaming jobs that count each crawl result exactly once, even if it is late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.functions.numbers import fill_null
from placelight.listings.known_urls import OWN, COMPETITOR
from placelight.listings.results import clean_results, with_bad_domain
from placelight.operators.key_filter import build_duplicate_key_filter
from placelight.plans.graph import Detail, ScoringGraph
from placelight.settings import DEFAULT_SETTINGS, ScoringSettings
from placelight.sources.files import join_path
from placelight.sources.scratch import materialize
from placelight.sources.versioned import VERSION_COLUMN, Merge, VersionedTable
from placelight.sources.warehouse import Warehouse
from placelight.streaming.job import FileStreamJob

# A result is late if it is loaded at least this many calendar days after its search date.
_LATE_DAYS = 2


class ResultStreamJob(FileStreamJob):
    """Base job that deduplicates results within and across micro-batches.

    Duplicates may arrive at any time, so seen ids are retained indefinitely in a table partitioned
    by search date. Duplicates share that date, so a batch reads only the partitions for its dates.
    Ids are counted first, so full rows are compared and shuffled only for candidate duplicates.
    Duplicates within a batch are combined map-side before the shuffle, however many there are.
    `prepare` must keep ``result_id`` and ``search_date``.
    """

    source_table = "search_results"

    def __init__(
        self, spark: SparkSession, input_path: str, output_dir: str, **options
    ):
        super().__init__(spark, input_path, output_dir, **options)
        seen_ids_path = join_path(output_dir, "_seen", self.target_table)
        self._seen = VersionedTable(spark, seen_ids_path, by_day="search_date")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch_df, "arrivals")
        incoming_ids = incoming.select("result_id")
        seen_ids = incoming_ids.limit(0)
        if batch_id > 0:
            days = [
                row.search_date
                for row in incoming.select("search_date").distinct().collect()
            ]
            # Use only earlier versions so a replayed batch doesn't treat its own ids as duplicates.
            history = self._seen.read_with_versions(days).filter(
                F.col(VERSION_COLUMN) < batch_id
            )
            seen_ids = history.select("result_id")
        candidates, unique_results = build_duplicate_key_filter(
            incoming_ids.union(seen_ids)
        ).split(incoming)
        deduplicated = materialize(candidates.distinct(), "suspects").join(
            seen_ids, "result_id", "left_anti"
        )
        new_results = materialize(unique_results.unionByName(deduplicated), "unseen")
        self._seen.add(
            new_results.select("result_id", "search_date"), batch_id, self._notes()
        )
        self.write_unseen(new_results, batch_id)

    def write_unseen(self, results: DataFrame, batch_id: int) -> None:
        """Write the deduplicated results that did not appear in any earlier batch."""
        super().write(results, batch_id)

    def _tables(self) -> list[VersionedTable]:
        return [self.table, self._seen]


class ResultIngest(ResultStreamJob):
    """Appends typed results to a table and quarantines invalid ones with a ``reason``."""

    target_table = "results"

    def __init__(
        self, spark: SparkSession, input_path: str, output_dir: str, **options
    ):
        super().__init__(spark, input_path, output_dir, **options)
        self.quarantine = VersionedTable(
            spark, join_path(output_dir, "quarantined_results")
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return _with_rejection_reason(batch_df).filter("reason IS NULL")

    def merge(self) -> None:
        return None

    def write_unseen(self, results: DataFrame, batch_id: int) -> None:
        self.quarantine.add(
            _with_rejection_reason(results).filter("reason IS NOT NULL"), batch_id
        )
        super().write_unseen(results, batch_id)

    def ledger(self) -> DataFrame:
        """Return all processed results with their ``destination``: ``table`` or ``quarantine``."""
        valid = self.read().withColumn("destination", F.lit("table"))
        if self.quarantine.version() is None:
            return valid
        return valid.union(
            self.quarantine.read().withColumn("destination", F.lit("quarantine"))
        )


class DailyPageSummary(ResultStreamJob):
    """Counts home page, own, competitor and negative results per location and search date.

    Each batch is joined to the locations and listings in ``source`` as of processing time.
    """

    target_table = "daily_page_summary"

    _KEY = ("location_id", "search_date")
    _COUNTS = ("ct", "sum_is_hp", "own_results", "rival_results", "neg_content_ct")

    def __init__(
        self,
        source: Warehouse,
        input_path: str,
        output_dir: str,
        settings: ScoringSettings = DEFAULT_SETTINGS,
        **options,
    ):
        super().__init__(source.spark, input_path, output_dir, **options)
        self._source = source
        self._settings = settings

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.dropna(subset=["tenant_id", "location_code", "search_date"])

    def changes(self, batch_df: DataFrame) -> DataFrame:
        graph = ScoringGraph(self._source.read, self._settings).over(batch_df)
        matched = graph.enrich(batch_df, Detail.LISTING).dropna(subset="location_id")
        hp_domain_rank = F.when(F.col("is_hp_domain") == 1, F.col("result_rank"))
        return (
            with_bad_domain(matched, graph.table("bad_domains"), graph.crawl)
            .groupBy(*self._KEY)
            .agg(
                F.count("*").alias("ct"),
                F.sum("is_hp").alias("sum_is_hp"),
                F.count_if(F.col("is_comp") == OWN).alias("own_results"),
                F.count_if(F.col("is_comp") == COMPETITOR).alias("rival_results"),
                F.sum("is_bad_domain").alias("neg_content_ct"),
                F.min(hp_domain_rank).alias("best_hp_rank"),
            )
        )

    def merge(self) -> Merge:
        totals = [F.sum(name).alias(name) for name in self._COUNTS]
        best_hp_rank = F.min("best_hp_rank").alias("best_hp_rank")
        return lambda df: df.groupBy(*self._KEY).agg(*totals, best_hp_rank)


class WeeklyDomainRanks(ResultStreamJob):
    """Computes the mean rank and rating of non-map results per domain and search week.

    There is no watermark, so a late result updates its week's aggregates regardless of age.
    """

    target_table = "weekly_domain_ranks"

    _KEY = ("week_start", "domain")
    _SUMS = ("ct", "rank_sum", "n_ranked", "rating_sum", "n_rated", "n_late")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        non_map = clean_results(source_df.dropna(subset=["search_date", "url"])).filter(
            "is_map = 0"
        )
        return non_map.select(
            "result_id",
            "search_date",
            "domain",
            "result_rank",
            F.when(F.col("rating_num") > 0, F.col("rating_num")).alias("rating"),
            (F.datediff("loaded_at", "search_date") >= _LATE_DAYS).alias("is_late"),
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(
            F.trunc("search_date", "week").alias("week_start"), "domain"
        ).agg(
            F.count("*").alias("ct"),
            F.sum("result_rank").alias("rank_sum"),
            F.count("result_rank").alias("n_ranked"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("n_rated"),
            F.count_if("is_late").alias("n_late"),
        )

    def merge(self) -> Merge:
        totals = [F.sum(name).alias(name) for name in self._SUMS]
        return lambda df: df.groupBy(*self._KEY).agg(*totals)

    def read(self) -> DataFrame:
        """Compute the means from the stored sums and counts, which are additive across batches."""
        avg_rank = F.try_divide("rank_sum", "n_ranked").alias("avg_rank")
        avg_rating = F.try_divide("rating_sum", "n_rated").alias("avg_rating")
        return super().read().select(*self._KEY, "ct", avg_rank, avg_rating, "n_late")


def _with_rejection_reason(results: DataFrame) -> DataFrame:
    reason = (
        F.when(F.isnull("tenant_id") | F.isnull("location_code"), "no_location")
        .when(F.isnull("search_date"), "no_date")
        .when(F.trim(fill_null("url", "")) == "", "no_url")
    )
    return clean_results(results).withColumn("reason", reason)

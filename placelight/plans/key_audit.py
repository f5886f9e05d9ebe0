"""Data quality checks on the scoring join keys, with a quarantine for failing rows."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.concurrency import run_in_parallel
from placelight.functions.numbers import fill_null
from placelight.listings.known_urls import LISTING_KEY
from placelight.listings.locations import SITE_KEY
from placelight.listings.results import deduplicate_results
from placelight.operators.joins import (
    can_broadcast,
    lookup,
    materialize_for_size_estimate,
)
from placelight.operators.key_filter import build_duplicate_key_filter
from placelight.sources.warehouse import Warehouse

_WEIGHT_KEY = ["source_code", "industry", "country"]


class Finding(NamedTuple):
    """The rows that fail a check, and the aggregate expression that counts the violations."""

    rows: DataFrame
    n_bad: Column


def find_key_problems(read: Callable[[str], DataFrame]) -> dict[str, Finding]:
    """Return, per check, the source rows a join would drop or duplicate. Null keys never match."""
    results_df = read("search_results")
    locations_df = read("locations")
    weights_df = read("source_weights")

    def find_unmatched_rows(
        df: DataFrame, reference_df: DataFrame, join_key: list[str], row_key: list[str]
    ):
        return lookup(
            df,
            reference_df.select(*join_key).distinct(),
            join_key,
            spread_by=row_key,
            how="left_anti",
        )

    def find_unmatched_results(
        df: DataFrame, reference_df: DataFrame, join_key: list[str]
    ) -> DataFrame:
        """Return deduplicated unmatched results, comparing keys first to shuffle only those rows."""
        if can_broadcast(reference_df):
            return deduplicate_results(
                find_unmatched_rows(df, reference_df, join_key, ["result_id"])
            )
        # Unless the distinct keys are materialized, Spark may join first and sort one key per result.
        distinct_keys_df = materialize_for_size_estimate(
            df.select(*join_key).distinct(), "used_keys"
        )
        unmatched_keys_df = distinct_keys_df.join(
            reference_df.select(*join_key).distinct(), join_key, "left_anti"
        )
        unmatched_keys_df = materialize_for_size_estimate(
            unmatched_keys_df, "stray_keys"
        )
        join_options = {"how": "left_semi", "nulls_equal": True, "few_match": True}
        return deduplicate_results(
            lookup(
                df, unmatched_keys_df, join_key, spread_by=["result_id"], **join_options
            )
        )

    def find_ambiguous_rows(
        df: DataFrame, join_key: list[str], variant_count: Column, row_key: list[str]
    ):
        ambiguous_keys_df = (
            df.groupBy(*join_key)
            .agg(variant_count.alias("variants"))
            .filter("variants > 1")
        )
        return lookup(
            df, ambiguous_keys_df, join_key, spread_by=row_key, how="left_semi"
        )

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    ranked_results_df = results_df.filter(F.col("result_rank") >= 0)
    weighted_ranks_df = read("position_weights").filter(
        F.col("pos_parameter").isNotNull()
    )
    duplicate_candidates_df = build_duplicate_key_filter(
        results_df.select("result_id")
    ).keep(results_df)
    row_count = F.count("*")
    return {
        "result_repeats": Finding(
            count_occurrences(duplicate_candidates_df).filter("copies > 1"),
            F.sum(F.col("copies") - 1),
        ),
        "result_no_location": Finding(
            find_unmatched_results(results_df, locations_df, SITE_KEY), row_count
        ),
        "rank_no_weight": Finding(
            find_unmatched_results(
                ranked_results_df, weighted_ranks_df, ["result_rank"]
            ),
            row_count,
        ),
        "location_no_tenant": Finding(
            find_unmatched_rows(
                locations_df, read("tenants"), ["tenant_id"], ["location_id"]
            ),
            row_count,
        ),
        "location_code_shared": Finding(
            find_ambiguous_rows(locations_df, SITE_KEY, row_count, ["location_id"]),
            row_count,
        ),
        "url_no_location": Finding(
            find_unmatched_rows(
                count_occurrences(read("location_urls")),
                locations_df,
                ["location_id"],
                LISTING_KEY,
            ),
            F.sum("copies"),
        ),
        "weight_conflict": Finding(
            find_ambiguous_rows(
                weights_df, _WEIGHT_KEY, F.count_distinct("weight"), ["weight"]
            ),
            F.count_distinct(*_WEIGHT_KEY),
        ),
    }


def audit_keys(source: Warehouse, quarantine_dir: str) -> DataFrame:
    """Quarantine each check's failing rows in a table named after it; return ``n_bad`` per check."""
    findings = find_key_problems(source.read)
    quarantine = Warehouse(source.spark, quarantine_dir)

    def quarantine_and_count(check_name: str) -> DataFrame:
        invalid_df, n_bad = findings[check_name]
        quarantined_df = quarantine.publish(check_name, invalid_df)
        return quarantined_df.agg(
            F.lit(check_name).alias("check_name"), fill_null(n_bad, 0).alias("n_bad")
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(source.spark, quarantine_and_count, findings).values(),
    )

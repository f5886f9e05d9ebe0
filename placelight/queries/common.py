"""Shared helpers for the scoring and listing queries."""

from pyspark.sql import DataFrame, SparkSession

from placelight.plans.graph import ScoringGraph
from placelight.sources.scratch import resolve_output_folder
from placelight.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet source table."""
    return Warehouse(spark, data_dir).read(table_name)


def build_scoring_graph(
    spark: SparkSession, data_dir: str, *materialized_stages: str
) -> ScoringGraph:
    """Build the scoring graph over ``data_dir``, materializing the given stages for reuse."""
    graph = ScoringGraph(Warehouse(spark, data_dir).read, stored=materialized_stages)
    graph.build(materialized_stages)
    return graph


def publish(df: DataFrame, table_name: str, output_dir: str | None) -> DataFrame:
    """Overwrite a table in the output directory and read it back."""
    spark = df.sparkSession
    return Warehouse(spark, resolve_output_folder(spark, output_dir)).publish(
        table_name, df
    )

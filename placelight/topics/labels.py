"""Parse and encode crowdsourced labels, stored as one newline-delimited string per unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.functions.numbers import flag, fill_null
from placelight.functions.vectors import array_literal
from placelight.operators.bounded import collect_at_most, create_local_dataframe
from placelight.operators.joins import lookup, materialize_for_size_estimate
from placelight.operators.profile import exact_profile
from placelight.sources.csv_files import read_csv
from placelight.sources.schemas import table_schema

# The predefined labels that crowd workers choose from.
STANDARD_TOPICS = (
    "billing",
    "booking",
    "diagnosis",
    "family_medical_history",
    "front_desk",
    "hygiene",
    "manner",
    "medical_history",
    "parking",
    "waiting",
)
DEFAULT_TOPIC = "medical_history"

# Cardinality above this limit indicates that the field contains free text rather than labels.
MAX_LABELS = 100_000
_NUMERIC_COLUMNS = ["trusted_judgments", "topic_confidence"]


def read_crowd_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the crowdsourcing platform's CSV export using the ``labelled_reviews`` schema."""
    return read_csv(spark, path, table_schema("labelled_reviews"))


def parse_labels(topics: Column) -> Column:
    """Split on newlines into distinct, non-empty labels, unnormalised and sorted by code point."""
    return F.sort_array(
        F.array_except(F.split(fill_null(topics, ""), "\n"), F.array(F.lit("")))
    )


def get_labelled_units(labelled: DataFrame) -> DataFrame:
    """Return the units with at least one label, adding a sorted ``labels`` array."""
    topics = F.col("topics")
    return labelled.filter(topics.rlike("[^\n]")).withColumn(
        "labels", parse_labels(topics)
    )


def collect_label_classes(
    labelled: DataFrame, max_labels: int = MAX_LABELS
) -> list[str]:
    """Collect all distinct labels, including rare variants, sorted by code point.

    Raises an error if there are more than ``max_labels``.
    """
    topics = _explode_unit_topics(labelled).select("topic").distinct()
    return sorted(
        row.topic for row in collect_at_most(topics, max_labels, "distinct labels")
    )


def build_topic_rows(labelled: DataFrame) -> DataFrame:
    """Return one row per unit and ``topic``, with counts of topics per unit and units per topic."""
    unit_topics = _explode_unit_topics(labelled)
    topic_counts = unit_topics.groupBy("topic").agg(F.count("*").alias("topic_units"))
    topic_counts = materialize_for_size_estimate(topic_counts, "topic_sizes")
    joined = lookup(
        unit_topics, topic_counts, ["topic"], spread_by=["unit_id"], how="inner"
    )
    return joined.select("unit_id", "topic", "n_topics", "topic_units")


def with_topic_indicators(
    labelled: DataFrame, topics: Sequence[str] = STANDARD_TOPICS
) -> DataFrame:
    """Add an indicator column (1 or null) per topic and ``n_other``, the count of other labels."""
    indicators = {
        topic: F.when(F.array_contains("labels", topic), 1) for topic in topics
    }
    n_other = F.size(F.array_except("labels", array_literal(topics, "string")))
    return (
        labelled.withColumn("labels", parse_labels(F.col("topics")))
        .withColumns({**indicators, "n_other": n_other})
        .drop("labels")
    )


def build_target_matrix(labelled: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """Return each labelled unit with all observed ``classes`` and a multi-hot ``target`` array."""
    classes = array_literal(collect_label_classes(labelled, max_labels), "string")
    target = F.transform(classes, lambda label: flag(F.array_contains("labels", label)))
    units = get_labelled_units(labelled)
    return units.select("unit_id", classes.alias("classes"), target.alias("target"))


def profile_labelled(labelled: DataFrame) -> DataFrame:
    """Compute count, mean, dispersion and exact quartiles for each numeric column and topic."""
    numeric_df = labelled.select(
        [F.col(name).cast("double") for name in _NUMERIC_COLUMNS]
    )
    topics = _explode_unit_topics(labelled).select(
        F.concat(F.lit("topic:"), "topic"), F.lit(1.0)
    )
    # Nulls don't affect the statistics, but keep the numeric columns in an empty table's profile.
    placeholders = [(name, None) for name in _NUMERIC_COLUMNS]
    return exact_profile(
        create_local_dataframe(
            labelled.sparkSession, placeholders, "column_name string, value double"
        )
        .union(numeric_df.unpivot([], _NUMERIC_COLUMNS, "column_name", "value"))
        .union(topics)
    )


def _explode_unit_topics(labelled: DataFrame) -> DataFrame:
    return get_labelled_units(labelled).select(
        "unit_id",
        F.explode_outer("labels").alias("topic"),
        F.size("labels").alias("n_topics"),
    )

"""Build training batches from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Empty
input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.llm.jaccard import JaccardJoin
from placelight.llm.packing import pack_batches
from placelight.llm.quality import filter_by_policy
from placelight.llm.queries import read_repartitioned_documents, training_mix
from placelight.llm.secrets import SecretLedger
from placelight.llm.words import word_count
from placelight.session import build_session
from placelight.sources.scratch import (
    IterationCheckpoint,
    ScratchFolder,
    temporary_tables,
)
from placelight.sources.warehouse import Warehouse


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the default quality policy, which also rejects null and empty text."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity on five-word shingles.

    Keeps one row per cluster, with the lowest ID. Rows with no ID or no words pass through.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``, preserving all rows and null text."""
    ledger = SecretLedger(spark, ScratchFolder(spark, "secret-ledger").path)
    return ledger.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its ID, to match the target source weights.

    A null source is treated as a separate source. Documents with no words are excluded.
    """
    return training_mix(docs).documents


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document copy to a batch. Documents with no words are kept but unassigned."""
    return pack_batches(docs, word_count("text"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    If ``output_dir`` is set, the outputs are persisted there under the stage names. Training can
    then read text from ``source_mix`` and batch assignments from ``packing``.
    """
    docs = read_repartitioned_documents(spark, sf_dir)
    checkpoint = IterationCheckpoint("corpus-stage")
    for name, stage in STAGES:
        with temporary_tables():
            stage_df = stage(spark, docs, sf_dir)
            if output_dir:
                docs = Warehouse(spark, output_dir).publish(name, stage_df)
            else:
                docs = checkpoint.replace(stage_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data, arguments.output).show()

"""Run a corpus query on a directory of Parquet tables and write the result under the query name."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from placelight.llm import queries
from placelight.session import build_session
from placelight.sources.warehouse import Warehouse

QUERIES = (
    queries.document_quality,
    queries.quality_rule_ablations,
    queries.near_duplicate_groups,
    queries.document_secrets,
    queries.document_languages,
    queries.document_toxicity,
    queries.page_url_verdicts,
    queries.paragraph_token_counts,
    queries.source_mix,
    queries.length_bucket_batches,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and print its first rows."""
    parser = argparse.ArgumentParser(prog="placelight.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for query in QUERIES:
        help_text = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=help_text)
        subparser.add_argument("--data", required=True, help="folder of the tables")
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"placelight {args.name}")
    Warehouse(spark, args.output).publish(
        args.name, args.query(spark, args.data)
    ).show()


if __name__ == "__main__":
    main()

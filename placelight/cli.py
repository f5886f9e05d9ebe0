"""Command-line interface for running jobs and displaying or saving query results."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placelight.operators.bounded import create_local_dataframe
from placelight.plans.scoring_job import EXTRA_TABLES, ScoringJob
from placelight.plans.similar_reviews_job import find_similar_reviews
from placelight.plans.topic_model_job import train_topic_model
from placelight.queries.catalog import QUERIES
from placelight.reviews.index import ReviewIndex
from placelight.reviews.lsi import DEFAULT_TOPICS
from placelight.reviews.selection import deduplicate_reviews
from placelight.reviews.tokens import tokenize
from placelight.session import build_session
from placelight.settings import DEFAULT_SETTINGS
from placelight.sources.files import read_text
from placelight.sources.scratch import materialize
from placelight.sources.scripts import preview_script, run_script
from placelight.sources.warehouse import Warehouse
from placelight.topics.labels import DEFAULT_TOPIC
from placelight.topics.trees import TreeLimits
from placelight.topics.validation import DEFAULT_GRID


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"placelight {args.command}"
    )
    args.run(spark, args).show(args.rows, truncate=60)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every search and publish all tables, resuming an incomplete run by default."""
    settings = replace(DEFAULT_SETTINGS, as_of=args.as_of)
    mirror = args.mirror and _create_warehouse(
        spark, args.mirror, args.mirror_format, args.mirror_options
    )
    options = {"mirror": mirror, "extras": args.extras, "resume": not args.afresh}
    job = ScoringJob(_source(spark, args), args.output, settings, **options)
    job.run()
    return job.table_sizes()


def _similar_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the physician reviews most similar to a topic's labelled examples."""
    return find_similar_reviews(
        _source(spark, args),
        args.output,
        args.topic,
        args.latent_topics,
        sample_size=args.sample,
    ).orderBy("match_rank")


def _index_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a search index over all reviews."""
    documents = tokenize(deduplicate_reviews(_source(spark, args).read("reviews")))
    tokens_df = materialize(documents.select("review_id", "tokens"), "documents")
    return (
        ReviewIndex.build(tokens_df, args.index, args.latent_topics).model().strengths()
    )


def _search_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query a saved index with a topic's labelled examples and one review per keyword."""
    labelled_df = _source(spark, args).read("labelled_reviews")
    matches = ReviewIndex(spark, args.index).search(
        labelled_df, args.topic, args.keywords
    )
    return _publish_matches(matches, args.output).orderBy("match_rank", "search_name")


def _search_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query a saved index for the reviews most similar to the given words."""
    matches = ReviewIndex(spark, args.index).search_words(args.words)
    return _publish_matches(matches, args.output).orderBy("match_rank")


def _publish_matches(matches: DataFrame, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        return matches
    return Warehouse(matches.sparkSession, output_dir).publish("matches", matches)


def _train_topics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Grid-search the topic classifier on a CSV of crowdsourced labels and save the best model."""
    grid = json.loads(read_text(spark, args.grid)) if args.grid else DEFAULT_GRID
    report = train_topic_model(
        spark, args.csv, args.output, grid, TreeLimits(args.training_rows)
    )
    return report.orderBy("is_best", "mean_accuracy", ascending=False)


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Dry-run a SQL script, previewing each CREATE TABLE AS result without modifying data."""
    return preview_script(_source(spark, args), args.script, args.tables)


def _run_script(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL script on the full dataset and save the tables it creates and does not drop."""
    tables = run_script(_source(spark, args), args.script, args.output, args.tables)
    row_counts = [(name, table.count()) for name, table in tables.items()]
    return create_local_dataframe(
        spark, row_counts, "table_name string, row_count long"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    query, options = QUERIES[args.name], {}
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = args.output
    result_df = query(spark, args.data, **options)
    if args.output and not options:
        return Warehouse(spark, args.output).publish(args.name, result_df)
    return result_df


def _source(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return _create_warehouse(spark, args.data, args.format, args.options)


def _create_warehouse(
    spark: SparkSession, root: str, data_format: str, options_file: str | None
) -> Warehouse:
    options = json.loads(read_text(spark, options_file)) if options_file else {}
    return Warehouse(spark, root, data_format, options, options.pop("tables", {}))


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    display, data, source, output, optional_output, index, script = parent_parsers
    display.add_argument("--rows", type=int, default=20, help="result rows to print")
    data.add_argument(
        "--data", required=True, help="folder, or database schema, of the tables"
    )
    source.add_argument(
        "--format", default="parquet", help="Spark data source of the tables"
    )
    source.add_argument(
        "--options", help="JSON file of its options; by table under 'tables'"
    )
    output.add_argument("--output", required=True, help="folder for the results")
    optional_output.add_argument("--output", help="folder in which to keep the result")
    index.add_argument(
        "--index", required=True, help="folder of the review index alone"
    )
    script.add_argument("--script", required=True, help="file of SQL statements")
    script.add_argument(
        "--tables", nargs="+", help="the tables it reads, if not all that it names"
    )

    parser = argparse.ArgumentParser(prog="placelight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, display]
        )
        subparser.set_defaults(run=handler)
        return subparser

    score = add_command("score", _score, data, source, output)
    score.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="date of the run"
    )
    score.add_argument(
        "--afresh", action="store_true", help="do not resume an unfinished run"
    )
    score.add_argument(
        "--extras", nargs="+", default=(), choices=EXTRA_TABLES, metavar="TABLE"
    )
    score.add_argument(
        "--mirror", help="folder, or database schema, that gets every table too"
    )
    score.add_argument(
        "--mirror-format", default="jdbc", help="Spark data source of the mirror"
    )
    score.add_argument("--mirror-options", help="JSON file of its options")

    similar = add_command("similar-reviews", _similar_reviews, data, source, output)
    similar.add_argument("--topic", default=DEFAULT_TOPIC, help="label of the examples")
    similar.add_argument("--latent-topics", type=int, default=DEFAULT_TOPICS)
    similar.add_argument(
        "--sample", type=int, help="search only this many reviews, as a trial"
    )

    indexing = add_command("index-reviews", _index_reviews, data, source, index)
    indexing.add_argument("--latent-topics", type=int, default=DEFAULT_TOPICS)

    search = add_command(
        "search-index", _search_index, data, source, index, optional_output
    )
    search.add_argument("--topic", default=DEFAULT_TOPIC, help="label of the examples")
    search.add_argument(
        "--keywords", nargs="+", default=(), help="tokens that each pick a review"
    )
    add_command("search-words", _search_words, index, optional_output).add_argument(
        "words", nargs="+"
    )

    train = add_command("train-topics", _train_topics, output)
    train.add_argument(
        "--csv", required=True, help="file or folder of the crowd's export"
    )
    train.add_argument(
        "--grid", help="JSON file that lists the values to try for each setting"
    )
    train.add_argument(
        "--training-rows",
        type=int,
        default=TreeLimits.max_training_rows,
        help="the most labelled units that trees are fitted on",
    )

    add_command("preview", _preview, data, source, script)
    add_command("run-script", _run_script, data, source, script, output)

    query = add_command("query", _query, data, optional_output)
    query.add_argument("name", choices=QUERIES, metavar="name")
    return parser

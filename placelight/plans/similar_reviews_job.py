"""End-to-end similarity job: select reviews, fit an LSI model, and export the top matches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.functions.text import ascii_only
from placelight.operators.ranking import deterministic_sample
from placelight.reviews.lsi import DEFAULT_TOPICS, fit_lsi
from placelight.reviews.selection import (
    PHYSICIAN_REVIEW_FILTER,
    ReviewFilter,
    select_candidates,
)
from placelight.reviews.similarity import DEFAULT_TOP_K, find_matches_by_lsi
from placelight.reviews.tokens import tokenize
from placelight.sources.csv_files import export_csv
from placelight.sources.scratch import materialize
from placelight.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def find_similar_reviews(
    source: Warehouse,
    output_dir: str,
    topic: str,
    n_topics: int = DEFAULT_TOPICS,
    *,
    n_matches: int = DEFAULT_TOP_K,
    review_filter: ReviewFilter = PHYSICIAN_REVIEW_FILTER,
    sample_size: int | None = None,
) -> DataFrame:
    """Find labelling candidates: the reviews most similar to crowd-labelled ``topic`` examples.

    Writes two CSV exports to ``output_dir``: ``topic_terms``, the top terms of the first ten LSI
    topics, and ``similar_reviews``, the matches with their ASCII text, sorted by rank.

    Searches all reviews matching ``review_filter``. For a trial run, set ``sample_size`` to search
    a deterministic sample of them instead.
    """
    candidates_df = select_candidates(source.read("reviews"), review_filter)
    if sample_size is not None:
        candidates_df = deterministic_sample(
            candidates_df, "review_id", sample_size, 0, "draw_no"
        )
    corpus_df = materialize(tokenize(candidates_df), "corpus")
    model = fit_lsi(corpus_df, n_topics, keep_counts=True)
    terms_df = (
        model.top_terms().coalesce(1).sortWithinPartitions("topic_no", "term_rank")
    )
    path = export_csv(terms_df, output_dir, "topic_terms")
    logger.info("The strongest terms of the first latent topics are in %s", path)

    matches_df = find_matches_by_lsi(
        model, corpus_df, source.read("labelled_reviews"), [topic], n_matches
    )
    # There are at most n_matches rows, few enough to broadcast and write as a single sorted file.
    ascii_text = ascii_only(F.col("comment_text")).alias("comment_text")
    joined_df = corpus_df.join(F.broadcast(matches_df), "review_id").repartition(1)
    report_df = materialize(
        joined_df.select("review_id", ascii_text, "similarity_score", "match_rank"),
        "similar_reviews",
    )
    sorted_df = (
        report_df.coalesce(1).sortWithinPartitions("match_rank").drop("match_rank")
    )
    export_csv(sorted_df, output_dir, "similar_reviews")
    return report_df

"""Review tokenization, token frequencies, vocabulary, bags of words and query documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.functions import text
from placelight.functions.vectors import array_literal
from placelight.operators.joins import (
    can_broadcast,
    lookup,
    materialize_for_size_estimate,
)
from placelight.operators.key_filter import build_duplicate_key_filter
from placelight.operators.profile import element_counts
from placelight.operators.ranking import with_global_row_number

# Minimum token count before stop word removal; shorter texts cannot be compared meaningfully.
MIN_PIECES = 5
# A token that occurs only once cannot contribute to the similarity of two texts.
MIN_FREQUENCY = 2

# Tokens are hash-partitioned across this many sketches to avoid merging them all in one task.
_NUM_SKETCHES = 16


def tokenize(
    reviews: DataFrame, stop_words: Sequence[str] = text.STOP_WORDS
) -> DataFrame:
    """Add ``tokens`` and ``n_pieces`` from ``comment_text``, dropping texts that are too short."""
    comment = F.col("comment_text")
    tokenized = reviews.filter(text.has_min_tokens(comment, MIN_PIECES)).withColumn(
        "pieces", text.split_pieces(comment)
    )
    return tokenized.withColumns(
        {
            "n_pieces": F.size("pieces"),
            "tokens": text.drop_stop_words(F.col("pieces"), stop_words),
        }
    ).drop("pieces")


def explode_tokens(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode documents to one row per ``token``, retaining the columns in ``keep_cols``."""
    # Spark filters out empty arrays before a plain explode, which would tokenize each text twice.
    return documents.select(
        *keep_cols, F.explode_outer("tokens").alias("token")
    ).dropna(subset="token")


def token_frequency(documents: DataFrame) -> DataFrame:
    """Compute each token's corpus frequency (``freq``) and document frequency (``n_reviews``)."""
    return element_counts(documents, "tokens", "token", total="freq", rows="n_reviews")


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return the tokens that occur more than once, with their ``freq``."""
    token_counts = (
        explode_tokens(documents).groupBy("token").agg(F.count("*").alias("freq"))
    )
    return token_counts.filter(F.col("freq") >= MIN_FREQUENCY)


def assign_token_ids(vocab: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``token_id`` to a vocabulary, by descending frequency."""
    return with_global_row_number(vocab, [F.desc("freq"), "token"], "token_id")


def build_bag_of_words(documents: DataFrame, vocab: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``vocab`` token in each review."""
    return lookup(
        _count_review_tokens(documents),
        materialize_for_size_estimate(vocab.select("token"), "vocabulary"),
        ["token"],
        spread_by=["review_id"],
        how="left_semi",
        keys_like=explode_tokens(documents),
    ).select("review_id", "token", "n")


def _count_review_tokens(documents: DataFrame) -> DataFrame:
    """Count occurrences by review and token.

    In a large corpus, only rows that may have a duplicate ID are shuffled.
    """

    def count_with_shuffle(df: DataFrame) -> DataFrame:
        # Repartition first: whole reviews are far cheaper to shuffle than exploded tokens.
        exploded = explode_tokens(df.repartition("review_id"), "review_id")
        return exploded.groupBy("review_id", "token").agg(F.count("*").alias("n"))

    if can_broadcast(documents):
        return count_with_shuffle(documents)
    possible_duplicates, unique_docs = build_duplicate_key_filter(
        documents.select("review_id")
    ).split(documents)
    sorted_tokens = F.col("ordered")
    ends = F.col("ends")
    run_ends = F.transform(
        sorted_tokens,
        lambda token, i: F.when(~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i + 1),
    )
    run_lengths = F.transform(
        ends,
        lambda end, i: F.struct(
            F.get(sorted_tokens, end - 1).alias("token"),
            (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias("n"),
        ),
    )
    local_counts = (
        unique_docs.withColumn("ordered", F.sort_array("tokens"))
        .withColumn("ends", F.array_compact(run_ends))
        .select("review_id", F.inline_outer(run_lengths))
        .dropna(subset="token")
        .fillna({"n": 0})
    )
    return count_with_shuffle(possible_duplicates).union(local_counts)


def find_frequent_tokens(documents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tokens with at least ``min_share`` of all occurrences, using fixed-size sketches.

    There are no false negatives, and no token below half that share is reported. A sketch that
    tracks n items overcounts by at most 3.5/n of its input, here a quarter of ``min_share``.
    """
    k = round(2 / min_share)
    max_items_tracked = round(14 / min_share)
    sketches = (
        explode_tokens(documents)
        .groupBy(F.pmod(F.xxhash64("token"), F.lit(_NUM_SKETCHES)))
        .agg(
            F.count("*").alias("size"),
            F.expr(f"approx_top_k(token, {k}, {max_items_tracked})").alias("leaders"),
        )
    )
    merged = sketches.agg(
        F.sum("size").alias("total_tokens"),
        F.flatten(F.collect_list("leaders")).alias("leaders"),
    )
    return (
        merged.select("total_tokens", F.inline("leaders").alias("token", "est_freq"))
        .filter(F.col("est_freq") >= 0.75 * min_share * F.col("total_tokens"))
        .select("token", "total_tokens", "est_freq")
    )


def count_example_words(labelled: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Count word occurrences (``n``) per ``topic`` in the examples labelled with that topic.

    Topics match labels by substring. Text is split on whitespace only. A topic whose examples
    have no text keeps one row, with a null ``token``.
    """
    topic_array = array_literal(topics, "string")
    matched_topics = F.filter(
        topic_array, lambda topic: F.col("topics").contains(topic)
    )
    return (
        labelled.select(F.explode(matched_topics).alias("topic"), "comment_text")
        .withColumn(
            "token", F.explode_outer(text.split_on_whitespace(F.col("comment_text")))
        )
        .groupBy("topic", "token")
        .agg(F.count("*").alias("n"))
    )


def get_example_documents(labelled: DataFrame, topic: str) -> DataFrame:
    """Return the examples whose labels contain ``topic``, tokenized the same way as reviews."""
    return tokenize(labelled.filter(F.col("topics").contains(topic)))

"""Queries on review text: selection, tokenization, topic modelling and similarity search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placelight.operators.ranking import deterministic_sample
from placelight.plans.similar_reviews_job import find_similar_reviews
from placelight.queries.common import publish, read_table
from placelight.reviews import lda, lsi, selection, similarity, tokens
from placelight.reviews.index import SALES_PRESSURE_KEYWORDS, ReviewIndex
from placelight.sources.csv_files import export_csv, read_csv
from placelight.sources.files import join_path
from placelight.sources.scratch import resolve_output_folder, materialize
from placelight.sources.warehouse import Warehouse
from placelight.topics.labels import DEFAULT_TOPIC, MAX_LABELS, collect_label_classes


def review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of individual physicians that are long enough for similarity search."""
    return selection.select_candidates(read_table(spark, data_dir, "reviews"))


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 50_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic random sample of the candidate reviews, numbered in sampling order."""
    candidates_df = review_candidates(spark, data_dir)
    sample_df = deterministic_sample(candidates_df, "review_id", size, seed, "draw_no")
    return sample_df.select("review_id", "draw_no", "comment_text")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercase tokens, excluding stop words and very short reviews."""
    reviews_df = selection.deduplicate_reviews(read_table(spark, data_dir, "reviews"))
    return tokens.tokenize(reviews_df).select("review_id", "n_pieces", "tokens")


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's total count and document frequency across the reviews."""
    return tokens.token_frequency(review_tokens(spark, data_dir))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent review tokens with approximate counts, as stop word candidates."""
    return tokens.find_frequent_tokens(review_tokens(spark, data_dir))


def review_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign IDs to tokens that occur more than once and publish the vocabulary."""
    vocabulary_df = tokens.vocabulary(review_tokens(spark, data_dir))
    return publish(
        tokens.assign_token_ids(vocabulary_df), "review_vocabulary", output_dir
    )


def review_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary token per review."""
    documents_df = _materialize_review_tokens(spark, data_dir)
    return tokens.build_bag_of_words(documents_df, tokens.vocabulary(documents_df))


def topic_query_terms(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Build a topic's query document by counting vocabulary tokens in its labelled examples."""
    token_counts_df = tokens.count_example_words(
        read_table(spark, data_dir, "labelled_reviews"), [topic]
    )
    vocabulary_df = tokens.vocabulary(review_tokens(spark, data_dir))
    return token_counts_df.join(vocabulary_df, "token", "left_semi").select(
        "token", "n"
    )


def review_ascii_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated reviews as ASCII-only CSV and read them back."""
    reviews_df = selection.deduplicate_reviews(read_table(spark, data_dir, "reviews"))
    ascii_df = selection.strip_non_ascii(reviews_df)
    path = export_csv(
        ascii_df, resolve_output_folder(spark, output_dir), "ascii_reviews"
    )
    return read_csv(spark, path, "review_id bigint, comment_text string, n_removed int")


def lsi_topic_strengths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an LSI model on all reviews, save it, and return the strength of each topic."""
    model = lsi.fit_lsi(_materialize_review_tokens(spark, data_dir))
    model.save(resolve_output_folder(spark, output_dir))
    return model.strengths()


def lsi_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic LSI model on all reviews and return the top ten tokens per topic."""
    return lsi.fit_lsi(
        _materialize_review_tokens(spark, data_dir), n_topics=10
    ).top_terms()


def lsi_review_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each review's LSI vector and save the model for later searches."""
    documents_df = _materialize_review_tokens(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    model = lsi.fit_lsi(documents_df, keep_counts=True)
    vectors_df = publish(model.project(documents_df), "lsi_review_vectors", output_path)
    model.save(output_path)
    return vectors_df


def stored_index_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    keywords: Sequence[str] = SALES_PRESSURE_KEYWORDS,
) -> DataFrame:
    """Index all reviews, then search the stored index by labelled examples and example reviews."""
    index_path = join_path(resolve_output_folder(spark, output_dir), "review_index")
    ReviewIndex.build(_materialize_review_tokens(spark, data_dir), index_path)
    labelled_df = read_table(spark, data_dir, "labelled_reviews")
    return ReviewIndex(spark, index_path).search(labelled_df, topic, keywords)


def similar_reviews_per_topic(
    spark: SparkSession, data_dir: str, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return the top 200 reviews per crowdsourced label by LSI similarity to its examples."""
    documents_df = _materialize_review_tokens(spark, data_dir)
    labelled_df = read_table(spark, data_dir, "labelled_reviews")
    model = lsi.fit_lsi(documents_df, keep_counts=True)
    topics = collect_label_classes(labelled_df, max_labels)
    return similarity.find_matches_by_lsi(model, documents_df, labelled_df, topics)


def keyword_similar_reviews(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("bill", "fees", "insurance"),
) -> DataFrame:
    """Return the top 200 reviews by LSI similarity to ``keywords``, for topics without examples."""
    documents_df = _materialize_review_tokens(spark, data_dir)
    model = lsi.fit_lsi(documents_df, keep_counts=True)
    return similarity.find_matches_by_keywords(
        model, model.project(documents_df), keywords
    )


def similar_reviews_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    n_topics: int = lsi.DEFAULT_TOPICS,
) -> DataFrame:
    """Find and export the 200 physician reviews most similar to a topic's labelled examples."""
    output_path = resolve_output_folder(spark, output_dir)
    return find_similar_reviews(
        Warehouse(spark, data_dir), output_path, topic, n_topics
    )


def lda_similar_reviews(
    spark: SparkSession,
    data_dir: str,
    topic: str = DEFAULT_TOPIC,
    n_topics: int = lda.DEFAULT_TOPICS,
) -> DataFrame:
    """Return the top 200 physician reviews by LDA similarity to a topic's examples."""
    candidates_df = tokens.tokenize(review_candidates(spark, data_dir))
    documents_df = materialize(candidates_df.select("review_id", "tokens"), "documents")
    labelled_df = read_table(spark, data_dir, "labelled_reviews")
    return similarity.find_matches_by_lda(
        documents_df, labelled_df, topic, n_topics
    ).drop("topic")


def embedding_top_matches(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Return each label's top 200 stored embeddings by cosine similarity to its summed examples."""
    return similarity.find_matches_by_embedding(
        read_table(spark, data_dir, "embeddings"), width
    )


def _materialize_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(review_tokens(spark, data_dir).drop("n_pieces"), "documents")

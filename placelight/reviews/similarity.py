"""Similarity search for the reviews closest to labelled examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.functions import text
from placelight.functions.numbers import fill_null
from placelight.functions.vectors import is_finite_vector, vector_sum
from placelight.operators.bounded import create_local_dataframe
from placelight.operators.joins import lookup
from placelight.operators.nearest import top_cosine_matches
from placelight.reviews import lda, tokens
from placelight.reviews.lsi import LsiModel
from placelight.sources.scratch import materialize

DEFAULT_TOP_K = 200


def find_matches_by_lsi(
    model: LsiModel,
    documents: DataFrame,
    labelled: DataFrame,
    topics: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` reviews most similar to the examples of each ``topic`` in LSI space."""
    queries = model.project_queries(
        tokens.count_example_words(labelled, topics), "topic"
    )
    return _find_nearest_reviews(model.project(documents), queries, k)


def find_matches_by_keywords(
    model: LsiModel, vectors: DataFrame, keywords: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` reviews whose LSI ``vectors`` are most similar to a keyword query.

    Matching is semantic, so reviews need not contain the keywords. The model and vectors may be
    loaded from storage. Keywords are split the same way as reviews. Raises `ValueError` if the
    vocabulary is non-empty but contains none of the keyword tokens.
    """
    spark = model.spark
    query_rows = [("keywords", " ".join(keywords))]
    query = create_local_dataframe(spark, query_rows, "topic string, text string")
    tokenized_query = query.withColumn("tokens", text.split_pieces(F.col("text")))
    words = tokens.explode_tokens(tokenized_query, "topic").withColumn("n", F.lit(1))
    if (
        len(model.loadings.tokens)
        and words.join(model.loadings.to_frame(spark), "token").isEmpty()
    ):
        raise ValueError(
            f"None of the keywords is in the vocabulary: {', '.join(keywords)}"
        )
    return _find_nearest_reviews(
        vectors, model.project_queries(words, "topic"), k
    ).drop("topic")


def find_matches_by_lda(
    documents: DataFrame,
    labelled: DataFrame,
    topic: str,
    n_topics: int = lda.DEFAULT_TOPICS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` reviews most similar to the examples by LDA topic distribution."""
    examples = tokens.get_example_documents(labelled, topic).withColumn(
        "topic", F.lit(topic)
    )
    model = lda.fit_lda(documents, n_topics)
    return _find_nearest_reviews(
        model.project(documents), model.project_queries(examples, "topic"), k
    )


def find_matches_by_embedding(
    embeddings: DataFrame, dim: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each label, return the ``k`` embeddings most similar to the sum of its embeddings.

    Vectors that do not have exactly ``dim`` finite elements are ignored.
    """
    valid = embeddings.filter(
        is_finite_vector(F.col("embedding"), dim)
    ).withColumnsRenamed({"embedding": "vector", "label": "query_label"})
    labelled = valid.filter(F.col("query_label").isNotNull())
    queries = labelled.groupBy("query_label").agg(
        vector_sum("vector", dim).alias("vector")
    )
    return top_cosine_matches(
        valid, queries, k, key="vec_id", query_key="query_label", decimals=6
    )


class BagOfWordsSimilarity:
    """Cosine similarity between a review's token counts and those of a topic's combined examples.

    No corpus model is required, so a review can be scored as soon as it arrives.
    """

    def __init__(self, labelled: DataFrame, topic: str):
        exploded = tokens.explode_tokens(tokens.get_example_documents(labelled, topic))
        self._query = materialize(
            exploded.groupBy("token").agg(F.count("*").alias("wanted")), "query"
        )
        self._length = (
            self._query.agg(F.sqrt(F.sum(F.pow("wanted", 2)))).first()[0] or 0.0
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the ``similarity`` of each tokenized review, rounded to six decimals."""
        exploded = documents.select(
            "review_id", F.explode_outer("tokens").alias("token")
        )
        counts = exploded.groupBy("review_id", "token").agg(
            F.count("token").cast("double").alias("n")
        )
        weighted = lookup(
            counts, self._query, ["token"], spread_by=["review_id"], keys_like=exploded
        )
        n = F.col("n")
        cosine = F.try_divide(
            F.sum(n * F.col("wanted")), F.sqrt(F.sum(n * n)) * self._length
        )
        similarity = F.round(fill_null(cosine, 0.0), 6)
        return weighted.groupBy("review_id").agg(similarity.alias("similarity"))


def _find_nearest_reviews(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    matches = top_cosine_matches(
        vectors, queries, k, key="review_id", query_key="topic"
    )
    return matches.withColumnRenamed("similarity", "similarity_score")

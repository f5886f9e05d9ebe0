"""A persisted review index, built once and searched without rereading reviews or refitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.operators.nearest import top_cosine_matches
from placelight.reviews import tokens
from placelight.reviews.lsi import DEFAULT_TOPICS, LsiModel, fit_lsi
from placelight.reviews.similarity import DEFAULT_TOP_K, find_matches_by_keywords
from placelight.sources.files import list_names, replacing
from placelight.sources.scratch import materialize
from placelight.sources.warehouse import Warehouse

# Seed keywords for finding an initial example review about high-pressure sales.
SALES_PRESSURE_KEYWORDS = (
    "pushy",
    "hassle",
    "pressured",
    "pressure",
    "tactic",
    "stressful",
    "upsell",
)

_TABLES = "review_vocabulary review_bag_of_words lsi_review_vectors lsi_loadings lsi_strengths"


@dataclass(frozen=True)
class ReviewIndex:
    """The vocabulary, bags of words, LSI model and review vectors, stored in one directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str, n_topics: int = DEFAULT_TOPICS
    ) -> "ReviewIndex":
        """Build an index from materialized rows of ``review_id`` and ``tokens``.

        The tables must stay consistent, so they are staged and replace any existing index together.
        """
        spark = documents.sparkSession
        if set(list_names(spark, folder)) - {
            f"{name}.parquet" for name in _TABLES.split()
        }:
            raise ValueError(f"{folder} holds something other than a review index")
        model = fit_lsi(documents, n_topics, keep_counts=True)
        with replacing(spark, folder) as staging_dir:
            warehouse = Warehouse(spark, staging_dir)
            token_ids_df = tokens.assign_token_ids(tokens.vocabulary(documents))
            vocabulary_df = warehouse.publish("review_vocabulary", token_ids_df)
            warehouse.publish(
                "review_bag_of_words",
                tokens.build_bag_of_words(documents, vocabulary_df),
            )
            warehouse.publish("lsi_review_vectors", model.project(documents))
            model.save(staging_dir)
        return cls(spark, folder)

    def model(self) -> LsiModel:
        """Load the saved LSI model."""
        return LsiModel.load(self.spark, self.folder)

    def search(
        self,
        labelled_df: DataFrame,
        topic: str,
        keywords: Sequence[str],
        k: int = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Return the ``k`` most similar reviews for each query, in a single scan of the vectors.

        The ``topic`` query combines all examples with that label. Each keyword defines another
        query from one review, ``example_id``: the lowest review ID containing that exact token.
        Queries with no in-vocabulary tokens return no rows.
        """
        if topic in keywords:
            raise ValueError(f"{topic!r} cannot name both the topic and a keyword")
        warehouse = Warehouse(self.spark, self.folder)
        bag_of_words_df = warehouse.read("review_bag_of_words")
        keyword_matches_df = bag_of_words_df.filter(F.col("token").isin(*keywords))
        examples_df = (
            keyword_matches_df.groupBy("token")
            .min("review_id")
            .toDF("search_name", "example_id")
        )
        # Safe to broadcast: there is at most one example per keyword.
        examples_df = F.broadcast(materialize(examples_df, "examples"))
        example_tokens_df = bag_of_words_df.join(
            examples_df, F.col("review_id") == F.col("example_id")
        )
        topic_tokens_df = (
            tokens.count_example_words(labelled_df, [topic])
            .join(warehouse.read("review_vocabulary"), "token", "left_semi")
            .withColumnRenamed("topic", "search_name")
        )
        query_tokens_df = topic_tokens_df.unionByName(
            example_tokens_df.select(*topic_tokens_df.columns)
        )
        queries_df = self.model().project_queries(query_tokens_df, "search_name")
        vectors_df = warehouse.read("lsi_review_vectors")
        return (
            top_cosine_matches(
                vectors_df, queries_df, k, key="review_id", query_key="search_name"
            )
            .join(examples_df, "search_name", "left")
            .withColumnRenamed("similarity", "similarity_score")
            .select(
                "search_name",
                "review_id",
                "example_id",
                "similarity_score",
                "match_rank",
            )
        )

    def search_words(self, words: Sequence[str], k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the ``k`` reviews most similar to the words or phrases, treated as one query."""
        vectors_df = Warehouse(self.spark, self.folder).read("lsi_review_vectors")
        return find_matches_by_keywords(self.model(), vectors_df, words, k)

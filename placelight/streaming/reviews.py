"""Streaming job for reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.operators.ranking import top_k
from placelight.reviews.selection import select_candidates
from placelight.reviews.similarity import DEFAULT_TOP_K, BagOfWordsSimilarity
from placelight.reviews.tokens import tokenize
from placelight.sources.versioned import Merge
from placelight.streaming.job import FileStreamJob
from placelight.topics.labels import DEFAULT_TOPIC


class TopReviewMatches(FileStreamJob):
    """Maintains the top ``k`` physician reviews by bag-of-words similarity to a topic's examples.

    No deduplication state is needed: a duplicate gets the same score as the original, so it either
    merges with it or falls outside the top ``k``.
    """

    source_table = "reviews"
    target_table = "top_review_matches"

    def __init__(
        self,
        labelled: DataFrame,
        input_path: str,
        output_dir: str,
        topic: str = DEFAULT_TOPIC,
        k: int = DEFAULT_TOP_K,
        **options,
    ):
        super().__init__(labelled.sparkSession, input_path, output_dir, **options)
        self._likeness = BagOfWordsSimilarity(labelled, topic)
        self._k = k

    def changes(self, batch_df: DataFrame) -> DataFrame:
        documents = tokenize(select_candidates(batch_df)).select("review_id", "tokens")
        return self._best(self._likeness.score(documents))

    def merge(self) -> Merge:
        return self._best

    def _best(self, scored: DataFrame) -> DataFrame:
        order_by = [F.desc("similarity"), "review_id"]
        deduplicated = scored.groupBy("review_id").agg(
            F.max("similarity").alias("similarity")
        )
        return top_k(deduplicated, order_by, self._k, "match_rank")

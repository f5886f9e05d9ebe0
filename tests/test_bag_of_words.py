"""Tests for partition-local token counting on a large corpus."""

from placelight.operators.bounded import create_local_dataframe
from placelight.reviews.tokens import build_bag_of_words
from tests.support import assert_same_rows


def test_shuffles_only_reviews_with_duplicate_ids(large_spark, monkeypatch):
    rows = [(n, ["b", "a", "unknown", "b", None]) for n in range(200)]
    rows += [
        (-1, []),
        (-2, None),
        (-3, ["a"]),
        (-3, ["a", "b"]),
        (None, ["a"]),
        (None, ["a"]),
    ]
    documents = create_local_dataframe(
        large_spark, rows, "review_id long, tokens array<string>"
    )
    shuffled_counts = []
    original_repartition = type(documents).repartition

    def spy_repartition(df, *args):
        shuffled_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(documents), "repartition", spy_repartition)
    bow_df = build_bag_of_words(
        documents, create_local_dataframe(large_spark, [("a",), ("b",)], "token string")
    )
    unique_id_rows = [
        (n, token, count) for n in range(200) for token, count in (("a", 1), ("b", 2))
    ]
    assert_same_rows(
        bow_df.collect(), [*unique_id_rows, (-3, "a", 2), (-3, "b", 1), (None, "a", 2)]
    )
    assert dict(bow_df.dtypes)["n"] == "bigint"
    assert len(shuffled_counts) == 1 and 4 <= shuffled_counts[0] < 10

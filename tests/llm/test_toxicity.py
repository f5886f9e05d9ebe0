"""Tests for boosting, calibration, dense features, and toxicity scores on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from placelight.llm import queries, toxicity
from placelight.llm.boosting import BoostedTrees, Isotonic
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, write_documents, write_rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = BoostedTrees.fit(
        features[:2000], labels[:2000], n_trees=30, depth=2, learning_rate=0.3
    )
    assert np.mean((model.chances(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_isotonic_regression_matches_minimax_formula():
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 12, 80)
    labels = rng.random(80) < scores / 14
    unique_scores = np.unique(scores)

    def compute_minimax(score):
        def mean(low, high):
            return labels[(low <= scores) & (scores <= high)].mean()

        highs = unique_scores[unique_scores >= score]
        lows = unique_scores[unique_scores <= score]
        return max(min(mean(low, high) for high in highs) for low in lows)

    expected = [compute_minimax(score) for score in unique_scores]
    assert Isotonic.fit(scores, labels).calibrate(unique_scores) == pytest.approx(
        expected
    )


def test_dense_features_match_expected_values():
    # The insults are synthetic test data.
    texts = pa.array(["YOU utter 1d10t!!", "Zorbling sooo", None, "you"])
    learned_terms = pa.table({"term": ["zorb*"], "strength": [0.5]})
    features = toxicity.dense_features(texts, {"insult": ["idiot"]}, learned_terms)
    lexicon, strengths, second_person, obfuscated, word_shapes = np.split(
        features, [2, 5, 8, 9], axis=1
    )
    assert lexicon.tolist() == [[1, 1 / 3], [0, 0], [0, 0], [0, 0]]
    assert strengths.tolist() == [[0, 0, 0], [0.5, 0.25, 0.125], [0, 0, 0], [0, 0, 0]]
    assert second_person.tolist() == [
        [1 / 3, 1, 1 / 3],
        [0, 0, 0],
        [0, 0, 0],
        [1, 0, 0],
    ]
    assert obfuscated.tolist() == [[1], [0], [0], [0]]
    assert (6 * word_shapes[:3]).tolist() == [
        [2, 2, 2, 2, 2, 0],
        [0, 3, 0, 0, 0, 3],
        [0] * 6,
    ]


def test_flags_held_out_toxic_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_tables, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    labels = [
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    write_rows(
        tmp_path,
        "labels",
        LABELS_SCHEMA,
        [*labels, (-1, None), (-2, 0), (None, 1), (10**9, 1)],
    )
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(medium_tables, "documents")
    ]
    rows += [
        (-1 - n, text) for n, text in enumerate([*EDGE_CASE_TEXTS, "word " * 600_000])
    ]
    rows += [rows[0], (None, "no id")]
    scores = queries.document_toxicity(spark, write_documents(tmp_path, rows)).collect()

    assert len(scores) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert {
        row.doc_id for row in scores if row.held_out
    } & true_labels.keys() == held_out_ids
    flagged_ids = {row.doc_id for row in scores if row.predicted}
    toxic_ids = {doc_id for doc_id in held_out_ids if true_labels[doc_id]}
    assert len(flagged_ids & toxic_ids) >= 0.7 * len(toxic_ids)
    assert len(flagged_ids & held_out_ids - toxic_ids) <= 0.02 * len(held_out_ids)
    assert min(flagged_ids) >= 0


@pytest.mark.parametrize(
    "rows", [[], [(1, "text"), (2, None)]], ids=["empty", "unlabelled"]
)
def test_flags_no_documents_without_training_labels(spark, tmp_path, rows):
    write_rows(tmp_path, "labels", LABELS_SCHEMA, [])
    scores = queries.document_toxicity(spark, write_documents(tmp_path, rows))
    assert [row.predicted for row in scores.collect()] == [0] * len(rows)

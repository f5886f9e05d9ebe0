"""Tests for the string kernel and for language predictions on held-out documents."""

import math
import zlib
from statistics import fmean

import pyarrow as pa
import pytest

from placelight.llm import language, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, write_documents


def test_kernel_equals_normalized_shared_ngram_count():
    texts = ["Banana", "bandana", "añ 😀", "", "ab" * 300_000 + "c"]
    padded = [f" {text.lower()[-21:]} " for text in texts]
    ngram_sets = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    features = language.extract_ngram_features(pa.array(texts), 3)
    landmarks = language.Landmarks(
        [features.grams[features.rows == row] for row in (0, 2)]
    )
    expected = [
        len(a & b) / math.sqrt(len(a) * len(b))
        for a in ngram_sets
        for b in ngram_sets[0:3:2]
    ]
    assert landmarks.kernels(features).ravel() == pytest.approx(expected)


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_tables, tmp_path
):
    documents = read_rows(medium_tables, "documents")
    true_labels = {row["doc_id"]: row["lang"] for row in documents}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (
            row["doc_id"],
            row["text"],
            "wrong" if row["doc_id"] in held_out_ids else row["lang"],
        )
        for row in documents
    ]
    german_text = max(
        (row["text"] for row in documents if row["lang"] == "de"), key=len
    )
    edge_cases = [
        (-1 - n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "1 " * 400_000 + german_text])
    ]
    data_dir = write_documents(
        tmp_path, [*rows, *edge_cases, rows[0], (None, german_text, "de")]
    )
    predictions = queries.document_languages(spark, data_dir).collect()

    assert len(predictions) == len(rows) + len(edge_cases) + 2
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {
        row.doc_id for row in predictions if row.held_out
    } & true_labels.keys() == held_out_ids
    predicted = {row.doc_id: row.lang_pred for row in predictions}
    assert (
        fmean(predicted[doc_id] == true_labels[doc_id] for doc_id in held_out_ids)
        >= 0.98
    )
    assert {doc_id for doc_id, _ in edge_cases if predicted[doc_id] == "und"} == {
        -1,
        -2,
        -3,
        -5,
    }
    assert predicted[edge_cases[-1][0]] == predicted[None] == "de"


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, "text", None)], ["und"]),
        ([(n, "text", "xx") for n in range(9)], ["xx"] * 9),
    ],
    ids=["empty", "unlabelled", "one language"],
)
def test_handles_insufficient_training_data(spark, tmp_path, rows, expected):
    predictions = queries.document_languages(spark, write_documents(tmp_path, rows))
    assert [row.lang_pred for row in predictions.collect()] == expected

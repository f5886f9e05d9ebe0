"""Tests that LSI needs a single scan when the vocabulary tail is provably negligible."""

from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from placelight.operators.bounded import create_local_dataframe
from placelight.queries.reviews import similar_reviews_per_topic
from placelight.reviews import lsi
from placelight.reviews.count_matrix import CountMatrix
from placelight.reviews.lsi import LsiSolver, fit_lsi
from placelight.reviews.token_blocks import TokenBlocks
from tests.support import write_table

WORDS = "bill fees wait kind rude nurse".split()
N_TOPICS = 3
BROADCAST_SOLVER = LsiSolver(leading_tokens=len(WORDS))
JOIN_SOLVER = replace(BROADCAST_SOLVER, common_tokens=10)


@pytest.fixture(scope="module")
def texts() -> list[list[str]]:
    """Long synthetic reviews over a small vocabulary, half of them with one or two names."""
    counts = np.random.default_rng(5).geometric(
        1 / np.arange(16, 4, -2), (200, len(WORDS))
    )
    texts = [np.repeat(WORDS, row).tolist() for row in counts]
    for i in range(120):
        texts[i % 100].append(f"name{i % 40}")
    return texts


@pytest.fixture
def scan_widths(monkeypatch) -> list[int]:
    """Capture the basis width (values transferred per token) of each scan during a test."""
    widths = []
    original_gram_times = CountMatrix.gram_times

    def spy_gram_times(matrix, basis, precision):
        widths.append(basis.width)
        return original_gram_times(matrix, basis, precision)

    monkeypatch.setattr(CountMatrix, "gram_times", spy_gram_times)
    return widths


def as_documents(spark, texts):
    return create_local_dataframe(
        spark, list(enumerate(texts)), "review_id long, tokens array<string>"
    )


def dense_counts(texts, vocab) -> np.ndarray:
    return np.array(
        [[counts[token] for token in vocab] for counts in map(Counter, texts)],
        dtype=float,
    )


def assert_converged(model, texts, tolerance: float) -> None:
    vocab, vectors, _ = zip(
        *model.loadings.to_frame(model.spark).collect(), strict=True
    )
    assert sorted(vocab) == sorted({token for text in texts for token in text})
    counts = dense_counts(texts, vocab)
    vectors = np.array(vectors)
    assert model.singular_values == pytest.approx(
        np.linalg.svd(counts).S[:N_TOPICS], rel=1e-6
    )
    assert np.allclose(vectors.T @ vectors, np.eye(N_TOPICS))
    residuals = counts.T @ counts @ vectors / model.singular_values**2 - vectors
    assert np.linalg.norm(residuals, axis=0).max() <= tolerance


def test_tail_bound_equals_max_row_sum(spark):
    texts = [["top", "x", "x", "y"], ["y", "z", "top", None], ["z"], ["top"], []]
    common_tokens = pa.array(["top", "x", "y", "z"])
    matrix = CountMatrix(as_documents(spark, [*texts, None]), common_tokens, None)
    assert (
        matrix.tail_bound(1) == 6 >= np.linalg.norm(dense_counts(texts, "xyz"), 2) ** 2
    )
    assert matrix.tail_bound(4) == 0


@pytest.mark.parametrize("solver", [BROADCAST_SOLVER, JOIN_SOLVER])
def test_light_tail_needs_one_scan_without_random_vectors(
    spark, texts, scan_widths, solver
):
    model = fit_lsi(as_documents(spark, texts), N_TOPICS, solver)
    assert_converged(model, texts, solver.tolerance)
    assert scan_widths == [len(WORDS)]


def test_keeps_iterating_when_error_bound_exceeds_tolerance(spark, texts, scan_widths):
    solver = replace(JOIN_SOLVER, tolerance=1e-7)
    assert_converged(fit_lsi(as_documents(spark, texts), N_TOPICS, solver), texts, 1e-7)
    assert len(scan_widths) > 1


def test_keeps_iterating_when_tail_tokens_cooccur_heavily(spark, texts, scan_widths):
    texts = [*texts, ["bill", "odd0"], [f"odd{i}" for i in range(10)] * 20]
    model = fit_lsi(as_documents(spark, texts), N_TOPICS, BROADCAST_SOLVER)
    assert_converged(model, texts, BROADCAST_SOLVER.tolerance)
    assert len(scan_widths) > 1
    assert model.loadings.common.any(axis=1).all()


def test_finds_topic_with_only_tail_tokens(spark, texts):
    texts = [*texts, [f"odd{i}" for i in range(30)] * 50]
    model = fit_lsi(as_documents(spark, texts), N_TOPICS, BROADCAST_SOLVER)
    assert_converged(model, texts, BROADCAST_SOLVER.tolerance)
    assert model.singular_values[1] == pytest.approx(50 * np.sqrt(30))


def test_cached_counts_are_not_reused_for_new_reviews(spark, texts):
    model = fit_lsi(as_documents(spark, texts), N_TOPICS, keep_counts=True)
    (row,) = model.project(
        as_documents(spark, [["bill"] * 3 + ["name7"] * 4])
    ).collect()
    assert row.count_norm == 5


def test_topic_search_builds_token_blocks_once(
    spark, texts, scan_widths, tmp_path, monkeypatch
):
    reviews = [
        {"review_id": key, "comment_text": " ".join(text)}
        for key, text in enumerate(texts)
    ]
    write_table(tmp_path, "reviews", reviews)
    # Synthetic labelled review.
    labelled_review = {
        "unit_id": 1,
        "comment_text": "bill fees bill name39",
        "topics": "billing",
    }
    write_table(tmp_path, "labelled_reviews", [labelled_review])
    instances = []
    original_init = TokenBlocks.__init__

    def spy_init(blocks, *args, **kwargs):
        instances.append(blocks)
        original_init(blocks, *args, **kwargs)

    monkeypatch.setattr(TokenBlocks, "__init__", spy_init)
    monkeypatch.setattr(
        lsi, "fit_lsi", partial(fit_lsi, n_topics=N_TOPICS, solver=JOIN_SOLVER)
    )
    matches = (
        similar_reviews_per_topic(spark, str(tmp_path)).sort("review_id").collect()
    )

    vocab = sorted({token for text in texts for token in text})
    counts = dense_counts([*texts, labelled_review["comment_text"].split()], vocab)
    vectors = counts @ np.linalg.svd(counts[:-1]).Vh[:N_TOPICS].T
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = vectors[:-1] @ vectors[-1]
    assert [row.similarity_score for row in matches] == pytest.approx(
        expected, abs=1e-6
    )
    assert (len(instances), len(scan_widths)) == (1, 1)

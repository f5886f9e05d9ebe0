"""Tests comparing sparse LDA inference (high-weight topics only) with dense inference."""

import numpy as np
import pytest

from placelight.reviews import lda_inference
from placelight.reviews.lda_inference import (
    TopicInference,
    digamma,
    to_relative_weights,
)

N_DOCUMENTS, N_TOKENS, N_TOPICS = 200, 300, 450


def compute_topic_weights(topic_counts: np.ndarray) -> np.ndarray:
    return to_relative_weights(digamma(topic_counts[None] + 1 / N_TOPICS))[0]


def run_dense_inference(
    counts: np.ndarray, affinity: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return one document's expected topic counts and the number of iterations to converge."""
    topic_counts = np.ones(N_TOPICS)
    n_iter = 0
    delta = np.inf
    while delta > 1e-3 * counts.sum():
        topic_weights = compute_topic_weights(topic_counts)
        updated = topic_weights * (counts / (affinity @ topic_weights) @ affinity)
        topic_counts, n_iter, delta = (
            updated,
            n_iter + 1,
            np.abs(updated - topic_counts).sum(),
        )
    return topic_counts, n_iter


def run_inference(
    counts: np.ndarray, affinity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    inference = TopicInference(affinity)
    nonzero_indices = np.nonzero(counts)
    topic_counts = np.zeros((len(counts), N_TOPICS))
    stats = np.zeros((len(affinity), N_TOPICS + 1))
    for converged in inference.settle(*nonzero_indices, counts[nonzero_indices]):
        topic_counts[converged.rows[:, None], converged.topics] = converged.sizes
        inference.add_demand(converged, stats)
    return topic_counts, inference.shares(stats)


@pytest.fixture(scope="module")
def corpus() -> tuple[np.ndarray, np.ndarray]:
    """Token counts (one empty, one very long and many short documents) and token-topic weights."""
    rng = np.random.default_rng(1)
    lengths = [0, 3000, *rng.integers(1, 40, N_DOCUMENTS - 2)]
    counts = rng.multinomial(lengths, np.full(N_TOKENS, 1 / N_TOKENS))
    return counts, to_relative_weights(rng.normal(0, 3, (N_TOKENS, N_TOPICS)))


def test_topic_counts_and_sufficient_statistics_match_dense_inference(corpus):
    counts, affinity = corpus
    topic_counts, stats = run_inference(counts, affinity)
    dense_topic_counts = np.array(
        [run_dense_inference(row, affinity)[0] for row in counts]
    )
    topic_weights = np.array([compute_topic_weights(row) for row in dense_topic_counts])
    dense_stats = affinity * ((counts / (topic_weights @ affinity.T)).T @ topic_weights)
    assert np.abs(topic_counts - dense_topic_counts).max() < 1e-3
    assert np.abs(stats - dense_stats).max() < 1e-3


def test_evaluates_few_topics_per_iteration(corpus, monkeypatch):
    counts, affinity = corpus
    input_sizes = []
    monkeypatch.setattr(
        lda_inference, "digamma", lambda x: input_sizes.append(x.size) or digamma(x)
    )
    run_inference(counts, affinity)
    n_iter = sum(run_dense_inference(row, affinity)[1] for row in counts)
    assert 0 < sum(input_sizes) < n_iter * N_TOPICS / 5


def test_restores_pruned_topics_when_token_has_no_active_topic():
    log_weights = np.full((2, N_TOPICS), -100.0)
    log_weights[0, 0], log_weights[1, 100:], log_weights[1, 200] = 0, 0, 2
    counts = np.array([[3, 1]])
    affinity = to_relative_weights(log_weights)
    expected, _ = run_dense_inference(counts[0], affinity)
    assert expected[100:].sum() > 0.9
    assert run_inference(counts, affinity)[0][0] == pytest.approx(expected, abs=1e-5)

"""The E-step of latent Dirichlet allocation: infer soft topic assignments for a batch's tokens.

After one or two iterations, all but a few of a document's topics are at the minimum weight. From
then on only those active topics are updated, and the pruned ones are treated as a single constant.
If a pruned topic could become significant again, the document restarts with all topics, so pruning
does not lose accuracy.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A document has converged when an iteration reassigns at most this fraction of its tokens.
_CONVERGENCE_TOLERANCE = 1e-3
# Fraction of a document's tokens small enough to be lost to float32 rounding.
_ROUNDING_TOLERANCE = 1e-7
# Weights are clipped to this floor so that their products do not underflow in float32.
_MIN_LOG_WEIGHT = -30.0
_MIN_WEIGHT = np.exp(np.float32(_MIN_LOG_WEIGHT))
# Allowed numbers of topics per document after pruning.
_WIDTHS = (16, 64)
# Process documents in chunks of about this many weights for CPU cache efficiency.
_WEIGHTS_PER_BATCH = 1 << 20


class Documents(NamedTuple):
    """A bucket of similar-length documents, with one row per document in every array.

    Attributes:
        rows: Each document's row index in the batch.
        tokens: The IDs of each document's distinct tokens. Padding entries have a count of zero.
        sizes: The expected number of tokens assigned to each of the ``topics``.
    """

    rows: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    topics: np.ndarray
    sizes: np.ndarray

    def only(self, selector: np.ndarray | slice) -> "Documents":
        """Select documents by boolean mask, index array or slice."""
        return Documents(*(array[selector] for array in self))

    def narrowed(
        self, indices: np.ndarray, is_active: np.ndarray, width: int
    ) -> "Documents":
        """Prune the selected documents to ``width`` topics: all active ones, padded with inactive."""
        keep_mask = is_active[indices]
        n_padding = width - keep_mask.sum(axis=1, keepdims=True, dtype=np.int32)
        keep_mask[:, :width] |= (~keep_mask[:, :width]).cumsum(axis=1) <= n_padding
        flat_indices = np.flatnonzero(keep_mask).reshape(-1, width)
        columns = flat_indices - keep_mask.shape[1] * np.arange(len(indices))[:, None]
        topics, sizes = (
            array[indices[:, None], columns] for array in (self.topics, self.sizes)
        )
        return Documents(
            self.rows[indices],
            self.tokens[indices],
            self.counts[indices],
            topics,
            sizes,
        )

    def portions(self) -> Iterator["Documents"]:
        """Split the documents into chunks of about `_WEIGHTS_PER_BATCH` weights."""
        step = _WEIGHTS_PER_BATCH // (self.tokens.shape[1] * self.topics.shape[1]) + 1
        return (
            self.only(slice(start, start + step))
            for start in range(0, len(self.rows), step)
        )


class TopicInference:
    """Infers document topics from ``token_weights``, a token-topic matrix from `to_relative_weights`."""

    def __init__(self, token_weights: np.ndarray):
        self._affinity = token_weights
        self._n_topics = token_weights.shape[1]
        self._sums = token_weights.sum(axis=1)
        self._least = _MIN_WEIGHT * self._sums

    def settle(
        self, rows: np.ndarray, tokens: np.ndarray, counts: np.ndarray
    ) -> Iterator[Documents]:
        """Yield all non-empty documents with converged topic sizes. Input must be sorted by row."""
        doc_rows, starts, lengths = np.unique(
            rows, return_index=True, return_counts=True
        )
        buckets = np.ceil(2 * np.log2(np.maximum(lengths, 8)))
        for in_bucket in (buckets == bucket for bucket in np.unique(buckets)):
            offsets = np.arange(lengths[in_bucket].max())
            doc_lengths = lengths[in_bucket, None]
            indices = starts[in_bucket, None] + np.minimum(offsets, doc_lengths - 1)
            padded_counts = np.where(offsets < doc_lengths, counts[indices], 0).astype(
                np.float32
            )
            yield from self._settle_alike(
                self._start(doc_rows[in_bucket], tokens[indices], padded_counts)
            )

    def add_demand(self, converged: Documents, sufficient_stats: np.ndarray) -> float:
        """Accumulate statistics for `shares` and return the log-likelihood under the relative weights.

        ``sufficient_stats`` is updated in place. It has a row per token, a column per topic, and a
        final column that applies to all topics.
        """
        sizes = self._laid_out(converged.sizes, converged)
        topic_weights = self._leaning(sizes, self._top(sizes))
        above_floor = np.einsum(
            "dwk,dk->dw", self._weights(converged), topic_weights - _MIN_WEIGHT
        )
        normalizers = above_floor + self._least[converged.tokens]
        ratios = (converged.counts / normalizers).astype(float)
        rows, columns = np.nonzero(topic_weights > _MIN_WEIGHT)
        flat_indices = (
            converged.tokens[rows] * sufficient_stats.shape[1]
            + converged.topics[rows, columns, None]
        )
        increments = ratios[rows] * (topic_weights[rows, columns, None] - _MIN_WEIGHT)
        np.add.at(
            sufficient_stats.reshape(-1), flat_indices.ravel(), increments.ravel()
        )
        np.add.at(
            sufficient_stats[:, -1],
            converged.tokens.ravel(),
            _MIN_WEIGHT * ratios.ravel(),
        )
        log_probs = np.log(normalizers / topic_weights.sum(axis=1, keepdims=True))
        return float((converged.counts * log_probs).sum(dtype=float))

    def shares(self, sufficient_stats: np.ndarray) -> np.ndarray:
        """Convert ``sufficient_stats`` in place to expected token-topic counts."""
        expected_counts = sufficient_stats[:, :-1]
        expected_counts += sufficient_stats[:, -1:].copy()
        expected_counts *= self._affinity
        return expected_counts

    def _start(
        self, rows: np.ndarray, tokens: np.ndarray, counts: np.ndarray
    ) -> Documents:
        shape = (len(rows), self._n_topics)
        topics = np.broadcast_to(np.arange(self._n_topics, dtype=np.int32), shape)
        return Documents(
            rows, tokens, counts, topics, np.broadcast_to(np.float32(1), shape)
        )

    def _first_step(self, documents: Documents) -> Documents:
        """Run the first update using only token weights, since all topics start with equal sizes."""
        ratios = documents.counts / self._sums[documents.tokens]
        return documents._replace(
            sizes=(ratios[:, None] @ self._weights(documents))[:, 0]
        )

    def _settle_alike(self, documents: Documents) -> Iterator[Documents]:
        widths = [
            *(width for width in _WIDTHS if width < self._n_topics),
            self._n_topics,
        ]
        pending, restart_rows = [[] for _ in widths], []
        for level in reversed(range(len(widths))):
            if widths[level] == self._n_topics:
                chunks = map(self._first_step, documents.portions())
            elif pending[level]:
                fields = zip(*pending[level], strict=True)
                chunks = Documents(*map(np.concatenate, fields)).portions()
            else:
                continue
            for chunk in chunks:
                chunk, converged, needs_restart = self._advance(
                    chunk, [0, *widths][level]
                )
                restart_rows.append(chunk.rows[needs_restart])
                if converged.any():
                    yield chunk.only(converged)
                if (converged | needs_restart).all():
                    continue
                is_active = self._weighty(chunk.sizes, self._top(chunk.sizes))
                next_levels = np.where(
                    converged | needs_restart,
                    -1,
                    np.searchsorted(widths, is_active.sum(axis=1)),
                )
                for next_level in set(next_levels.tolist()) - {-1}:
                    indices = np.flatnonzero(next_levels == next_level)
                    pending[next_level].append(
                        chunk.narrowed(indices, is_active, widths[next_level])
                    )
        restart_mask = np.isin(documents.rows, np.concatenate(restart_rows))
        for chunk in documents.only(restart_mask).portions():
            yield self._advance(self._first_step(chunk), 0)[0]

    def _advance(
        self, documents: Documents, target_width: int
    ) -> tuple[Documents, np.ndarray, np.ndarray]:
        """Update each document's topic sizes until it has at most ``target_width`` active topics.

        Also returns masks of the documents that converged first and of those that must restart
        because they need a pruned topic.
        """
        final_sizes = documents.sizes.copy()
        max_log_weight = self._top(documents.sizes)
        converged, needs_restart = np.zeros((2, len(final_sizes)), dtype=bool)
        indices = np.flatnonzero(
            self._weighty(final_sizes, max_log_weight).sum(axis=1) > target_width
        )
        if not len(indices):
            return documents, converged, needs_restart
        current, max_log_weight, running = (
            documents.only(indices),
            max_log_weight[indices],
            np.ones(len(indices), dtype=bool),
        )
        token_weights = self._weights(current)
        lengths = current.counts.sum(axis=1)
        arrays = (current.counts, current.sizes, self._least[current.tokens])
        counts, sizes, floor_mass = (self._laid_out(array, current) for array in arrays)
        pruned_mass = np.zeros_like(floor_mass)
        if sizes.shape[1] < self._n_topics:
            pruned_mass = np.maximum(
                floor_mass - _MIN_WEIGHT * token_weights.sum(axis=2), 0
            )
        while len(indices):
            topic_weights = self._leaning(sizes, max_log_weight)
            ratios = counts / (
                np.einsum("dwk,dk->dw", token_weights, topic_weights) + pruned_mass
            )
            new_sizes = topic_weights * np.einsum("dwk,dw->dk", token_weights, ratios)
            delta = new_sizes - sizes
            sizes = new_sizes
            max_log_weight = self._top(new_sizes)
            # The net gain of the retained topics equals the net loss of the pruned topics.
            total_change = np.abs(delta).sum(axis=1) + np.abs(delta.sum(axis=1))
            within_tolerance = total_change <= _CONVERGENCE_TOLERANCE * lengths
            pruned_size = np.einsum("dw,dw->d", ratios, pruned_mass)
            over_pruned = pruned_size > np.where(
                within_tolerance,
                _ROUNDING_TOLERANCE * lengths,
                np.maximum(self._bar(max_log_weight), 0),
            )
            should_stop = within_tolerance | over_pruned
            if target_width:
                should_stop |= (
                    self._weighty(sizes, max_log_weight).sum(axis=1) <= target_width
                )
            stopped = np.flatnonzero(running & should_stop)
            if len(stopped):
                final_sizes[indices[stopped]], running[stopped] = sizes[stopped], False
                converged[indices[stopped]], needs_restart[indices[stopped]] = (
                    within_tolerance[stopped],
                    over_pruned[stopped],
                )
            # Copying the weights costs more than an iteration, so compact only once half have stopped.
            if 2 * np.count_nonzero(running) <= len(indices):
                arrays = (
                    indices,
                    token_weights,
                    pruned_mass,
                    counts,
                    sizes,
                    max_log_weight,
                    lengths,
                    running,
                )
                (
                    indices,
                    token_weights,
                    pruned_mass,
                    counts,
                    sizes,
                    max_log_weight,
                    lengths,
                    running,
                ) = [_select_rows(array, running) for array in arrays]
        return (
            documents._replace(sizes=final_sizes),
            converged & ~needs_restart,
            needs_restart,
        )

    def _laid_out(self, values: np.ndarray, documents: Documents) -> np.ndarray:
        """Use column-major order for pruned documents, which is faster in NumPy with few topics."""
        return (
            np.asfortranarray(values)
            if documents.topics.shape[1] < self._n_topics
            else values
        )

    def _weights(self, documents: Documents) -> np.ndarray:
        if documents.topics.shape[1] == self._n_topics:
            return self._affinity.take(documents.tokens, axis=0)
        tokens, topics = (
            np.ascontiguousarray(array.T, np.intp)
            for array in (documents.tokens, documents.topics)
        )
        return np.stack(
            [
                self._affinity.take(offsets + topics)
                for offsets in tokens * self._n_topics
            ],
            1,
        ).T

    def _top(self, sizes: np.ndarray) -> np.ndarray:
        return digamma(sizes.max(axis=1) + 1 / self._n_topics)

    def _leaning(self, sizes: np.ndarray, max_log_weight: np.ndarray) -> np.ndarray:
        shifted = digamma(sizes + 1 / self._n_topics) - max_log_weight[:, None]
        return np.exp(np.maximum(shifted, _MIN_LOG_WEIGHT))

    def _bar(self, max_log_weight: np.ndarray) -> np.ndarray:
        """Return a per-document size threshold at or below which topics have the minimum weight.

        Follows from the bound digamma(x) < -1/x for small x.
        """
        return -1 / (max_log_weight + _MIN_LOG_WEIGHT) - 1 / self._n_topics

    def _weighty(self, sizes: np.ndarray, max_log_weight: np.ndarray) -> np.ndarray:
        return sizes > self._bar(max_log_weight)[:, None]


def _select_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Select rows by boolean mask, preserving the array's memory layout."""
    return (
        values.T.compress(mask, axis=-1).T
        if values.flags.f_contiguous
        else values[mask]
    )


def to_relative_weights(log_weights: np.ndarray) -> np.ndarray:
    """Exponentiate log weights, scaling each row so that its maximum is 1."""
    shifted = (log_weights - log_weights.max(axis=1, keepdims=True)).astype(
        np.float32, copy=False
    )
    return np.exp(np.maximum(shifted, _MIN_LOG_WEIGHT))


def digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function to within 0.002 for all positive x.

    Applies two steps of the recurrence, then the asymptotic series.
    """
    shifted = x + 1.5
    return np.log(shifted) + 1 / (24 * shifted * shifted) - 1 / x - 1 / (x + 1)

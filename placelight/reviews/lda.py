"""Topic modelling with latent Dirichlet allocation (LDA), an alternative to LSI.

Training uses variational EM (Blei, Ng and Jordan, 2003): tasks infer the topics of their reviews
and Spark aggregates the expected counts per token, repeating until convergence. Spark ML's LDA
broadcasts a dense row for every token, which does not scale to a real vocabulary. Here only common
tokens are broadcast. Rare tokens stay in a DataFrame as sparse rows and are joined to reviews
through `token_blocks`, so the common/rare cutoff affects the query plan but not the model.
"""

import logging
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.functions.vectors import flatten_lists, from_matrix
from placelight.operators.skew import repartition_for_parallelism
from placelight.reviews import tokens
from placelight.reviews.count_matrix import split_vocabulary
from placelight.reviews.lda_inference import (
    TopicInference,
    digamma,
    to_relative_weights,
)
from placelight.reviews.token_blocks import TokenBlocks, read_blocks
from placelight.sources.scratch import IterationCheckpoint

logger = logging.getLogger(__name__)

DEFAULT_TOPICS = 450

_EXPECTED_COUNTS_SCHEMA = (
    "place long, token string, topics array<long>, shares array<double>"
)
# Sentinel topic index for log-likelihood rows, so one scan yields both counts and likelihood.
_LIKELIHOOD_ROW_INDEX = -1
# Tokens per batch when computing weights and emitting rows.
_TOKENS_PER_BATCH = 256
# Coalesce batches to this many token occurrences, as a few documents need far more iterations.
_OCCURRENCES_PER_BATCH = 1 << 19
# Expected counts below this would be lost to float32 rounding when added to the prior.
_MIN_SHARE = 1e-10


class _TopicState(NamedTuple):
    """Model state sent to tasks: common tokens, their expected counts by topic, and topic totals.

    ``counts`` is None before the first iteration.
    """

    common: pa.Array
    counts: np.ndarray | None
    totals: np.ndarray
    n_tokens: int


@dataclass(frozen=True)
class LdaModel:
    """An LDA model; ``rare`` holds ``topics`` and expected counts (``shares``) per rare ``token``."""

    topics: _TopicState
    rare: DataFrame | None

    def project(self, documents: DataFrame) -> DataFrame:
        """Infer a topic mixture ``vector`` for materialized rows of ``review_id`` and ``tokens``."""
        repartitioned_df = repartition_for_parallelism(
            documents.select("review_id", "tokens"), "review_id"
        )
        return self._mixtures(repartitioned_df, "review_id")

    def project_queries(self, examples: DataFrame, key: str) -> DataFrame:
        """Infer a topic mixture per ``key``, treating all its ``tokens`` rows as one document."""
        counts_df = tokens.explode_tokens(examples, key).groupBy(key, "token").count()
        grouped_df = counts_df.groupBy(key).agg(
            F.collect_list(F.struct("token", "count")).alias("all")
        )
        queries_df = grouped_df.select(key, "all.token", "all.count").toDF(
            key, "tokens", "counts"
        )
        return self._mixtures(queries_df, key)

    def _mixtures(self, documents: DataFrame, key: str) -> DataFrame:
        state = self.topics

        def infer_mixtures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for vocabulary, _, inference, block in _iter_weighted_blocks(
                batches, state
            ):
                for batch in block:
                    mixtures = np.zeros(
                        (batch.num_rows, len(state.totals)), dtype=np.float32
                    )
                    for converged in inference.settle(
                        *_count_known_tokens(batch, vocabulary)
                    ):
                        mixtures[converged.rows[:, None], converged.topics] = (
                            converged.sizes
                        )
                    mixtures /= np.maximum(mixtures.sum(axis=1, keepdims=True), 1)
                    yield pa.record_batch(
                        {key: batch[key], "vector": from_matrix(mixtures)}
                    )

        schema = f"{key} {dict(documents.dtypes)[key]}, vector array<float>"
        if self.rare is not None:
            documents = TokenBlocks(documents, key, state.common, self.rare).with_rows(
                self.rare
            )
        return documents.mapInArrow(infer_mixtures, schema)


def fit_lda(
    documents: DataFrame,
    n_topics: int = DEFAULT_TOPICS,
    *,
    common_tokens: int = 8192,
    tolerance: float = 0.01,
) -> LdaModel:
    """Fit LDA to all materialized rows of ``review_id`` and ``tokens``, using the full vocabulary.

    Args:
        common_tokens: Maximum number of tokens whose rows are broadcast.
        tolerance: Stop when an iteration improves the per-token log-likelihood by less than this.
    """
    common, rare_df = split_vocabulary(tokens.vocabulary(documents), common_tokens)
    n_tokens = len(common) + (0 if rare_df is None else rare_df.count())
    if rare_df is not None:
        empty_array = F.array().cast("array<long>").alias("topics")
        rare_df = rare_df.select(
            "token", empty_array, empty_array.cast("array<double>").alias("shares")
        )
    model = LdaModel(_TopicState(common, None, np.zeros(n_topics), n_tokens), rare_df)
    corpus = repartition_for_parallelism(
        documents.select("review_id", "tokens"), "review_id"
    )
    blocks = (
        None if rare_df is None else TokenBlocks(corpus, "review_id", common, rare_df)
    )
    checkpoint = IterationCheckpoint("token_topics")
    prev_log_likelihood = -math.inf
    while True:
        input_df = corpus if blocks is None else blocks.with_rows(model.rare)
        model, log_likelihood = _run_em_iteration(model, input_df, checkpoint)
        logger.info("The log-likelihood per token is %.3f", log_likelihood)
        if not log_likelihood - prev_log_likelihood >= tolerance:
            return model
        prev_log_likelihood = log_likelihood


def _run_em_iteration(
    model: LdaModel, corpus: DataFrame, checkpoint: IterationCheckpoint
) -> tuple[LdaModel, float]:
    """Return the model after one EM iteration and the per-token log-likelihood of the input model."""
    state, rare_df = model.topics, None
    counts_df = (
        corpus.mapInArrow(
            lambda batches: _compute_expected_counts(batches, state),
            _EXPECTED_COUNTS_SCHEMA,
        )
        .repartition("place", "token")
        .select("place", "token", F.inline(F.arrays_zip("topics", "shares")))
        .groupBy("place", "token", F.col("topics").alias("topic"))
        .agg(F.sum("shares").alias("share"))
    )
    if model.rare is not None:
        entries = F.collect_list(F.struct("topic", "share")).alias("all")
        token_topics_df = checkpoint.replace(
            counts_df.groupBy("place", "token").agg(entries)
        )
        rare_df = token_topics_df.dropna(subset="token").select(
            "token", "all.topic", "all.share"
        )
        rare_df = rare_df.toDF("token", "topics", "shares")
        counts_df = (
            token_topics_df.select("place", F.inline("all"))
            .groupBy("place", "topic")
            .sum("share")
        )
    token_ids, topic_ids, counts = (
        column.to_numpy() for column in counts_df.drop("token").toArrow().columns
    )
    # Rare tokens have ``place`` -1, so their combined counts go in the last row.
    sums = np.zeros((len(state.common) + 1, len(state.totals) + 1))
    sums[token_ids, topic_ids] = counts
    totals = sums[:, :_LIKELIHOOD_ROW_INDEX].sum(axis=0)
    new_state = state._replace(
        counts=sums[:-1, :_LIKELIHOOD_ROW_INDEX].astype(np.float32), totals=totals
    )
    return LdaModel(new_state, rare_df), sums[-1, _LIKELIHOOD_ROW_INDEX] / max(
        totals.sum(), 1
    )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], state: _TopicState
) -> Iterator[pa.RecordBatch]:
    """Run the E-step, yielding expected token-topic counts as `_EXPECTED_COUNTS_SCHEMA` rows."""
    columns = ["place", "token", "topics", "shares"]

    def to_batches(
        token_ids: np.ndarray, token_keys: pa.Array, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _token_slices(len(token_ids)):
            mask = counts[chunk] > _MIN_SHARE
            offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
            entries = np.flatnonzero(mask) % mask.shape[1], counts[chunk][mask]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in entries
            ]
            yield pa.record_batch(
                [token_ids[chunk], token_keys[chunk], *list_arrays], columns
            )

    n_common = len(state.common)
    common_counts = np.zeros((n_common, len(state.totals)))
    log_likelihood = 0.0
    for vocabulary, log_scales, inference, block in _iter_weighted_blocks(
        batches, state
    ):
        sufficient_stats = np.zeros((len(vocabulary), len(state.totals) + 1))
        for batch in _coalesce_batches(block):
            for converged in inference.settle(*_count_known_tokens(batch, vocabulary)):
                log_likelihood += inference.add_demand(converged, sufficient_stats)
                log_likelihood += float(
                    (converged.counts * log_scales[converged.tokens]).sum()
                )
        counts = inference.shares(sufficient_stats)
        common_counts += counts[:n_common]
        yield from to_batches(
            np.full(len(vocabulary) - n_common, -1),
            vocabulary[n_common:],
            counts[n_common:],
        )
        del inference, sufficient_stats, counts
    null_tokens = pa.nulls(n_common + 1, pa.string())
    yield from to_batches(np.arange(n_common), null_tokens[1:], common_counts)
    yield pa.record_batch(
        [[-1], null_tokens[:1], [[_LIKELIHOOD_ROW_INDEX]], [[log_likelihood]]], columns
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch["tokens"])
        if sum(len(chunk.flatten()) for chunk in buffer) >= _OCCURRENCES_PER_BATCH:
            yield pa.record_batch({"tokens": pa.concat_arrays(buffer)})
            buffer = []
    if buffer:
        yield pa.record_batch({"tokens": pa.concat_arrays(buffer)})


def _token_slices(n_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + _TOKENS_PER_BATCH)
        for start in range(0, n_tokens, _TOKENS_PER_BATCH)
    )


def _iter_weighted_blocks(
    batches: Iterator[pa.RecordBatch], state: _TopicState
) -> Iterator[tuple[pa.Array, np.ndarray, TopicInference, Iterator[pa.RecordBatch]]]:
    """Yield each block's vocabulary (common tokens first), log scales, `TopicInference` and batches."""
    weights, log_scales = _compute_token_weights(state.common, state.counts, state)
    for rare_rows, block in read_blocks(batches, state.common):
        if rare_rows is None:
            yield state.common, log_scales, TopicInference(weights), block
            continue
        rare_tokens = rare_rows["token"].combine_chunks()
        rows, topic_ids = flatten_lists(rare_rows["topics"])
        counts = np.zeros((len(rare_tokens), len(state.totals)), dtype=np.float32)
        counts[rows, topic_ids.to_numpy()] = flatten_lists(rare_rows["shares"])[
            1
        ].to_numpy()
        rare_weights, rare_log_scales = _compute_token_weights(
            rare_tokens, counts, state
        )
        vocabulary = pa.concat_arrays([state.common, rare_tokens])
        all_log_scales = np.append(log_scales, rare_log_scales)
        yield vocabulary, all_log_scales, TopicInference(
            np.vstack([weights, rare_weights])
        ), block


def _compute_token_weights(
    vocabulary: pa.Array, counts: np.ndarray | None, state: _TopicState
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's relative topic weights and its log scale (its maximum log weight)."""
    prior = 1 / len(state.totals)
    digamma_totals = digamma(state.totals + prior * max(state.n_tokens, 1))
    weights = np.empty((len(vocabulary), len(state.totals)), dtype=np.float32)
    log_scales = np.empty(len(vocabulary))
    for chunk in _token_slices(len(vocabulary)):
        if state.counts is None:
            log_weights = _init_log_weights(vocabulary[chunk], state)
        else:
            log_weights = digamma(counts[chunk] + prior) - digamma_totals
        weights[chunk], log_scales[chunk] = to_relative_weights(
            log_weights
        ), log_weights.max(axis=1)
    return weights, log_scales


def _count_known_tokens(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count in-vocabulary tokens per document, returning row indices, token indices and counts."""
    rows, flat_tokens = flatten_lists(batch["tokens"])
    token_ids = pc.index_in(flat_tokens, vocabulary).fill_null(-1).to_numpy()
    flat_indices, inverse = np.unique(
        (rows * len(vocabulary) + token_ids)[token_ids >= 0], return_inverse=True
    )
    is_weighted = "counts" in batch.schema.names
    weights = (
        batch["counts"].flatten().to_numpy()[token_ids >= 0] if is_weighted else None
    )
    return *np.divmod(flat_indices, len(vocabulary)), np.bincount(inverse, weights)


def _init_log_weights(vocabulary: pa.Array, state: _TopicState) -> np.ndarray:
    """Initialize near-uniform log weights with deterministic noise seeded by each token."""
    seeds = np.array(
        [zlib.crc32(token.encode()) for token in vocabulary.to_pylist()],
        dtype=np.uint64,
    )
    factors = np.random.default_rng(0).integers(
        2**64, size=len(state.totals), dtype=np.uint64
    )
    return 0.35 * (seeds[:, None] * factors / 2.0**64 - 1) - np.log(
        max(state.n_tokens, 1)
    )

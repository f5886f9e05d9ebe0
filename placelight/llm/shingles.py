"""Task-local helpers for word shingling, prefix filter signatures and Jaccard similarity."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placelight.llm.batches import (
    positions_in_runs,
    run_starts,
    sorted_distinct,
    split_words,
)

# A token's level is its log-scaled document frequency: 0 for one document, plus 8 per doubling.
_LEVELS_PER_DOUBLING = 8
# Tokens are indexed in pairs from a document frequency of 32, and in triples from 2,048.
_CLASS_LEVELS = (5 * _LEVELS_PER_DOUBLING, 11 * _LEVELS_PER_DOUBLING)
_TOKENS_PER_PRODUCT = 2048


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that one shorter than the shingle width becomes a single shingle.
    padded = np.zeros(len(words.rows) + width * (len(texts) + 1), dtype=np.uint64)
    padded[np.arange(len(words.rows)) + width * words.rows] = hashes[words.codes]
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = _extend_hashes(shingles, padded[offset : offset - width])
    counts = np.bincount(words.rows, minlength=len(texts))
    starts = np.cumsum(counts + width) - counts - width
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    return [
        sorted_distinct(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to one-byte levels that order tokens from rare to frequent."""
    return np.minimum(_LEVELS_PER_DOUBLING * np.log2(counts), 255).astype(np.uint8)


def prefix_signatures(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a set's signatures, at least one of which is shared with every similar set.

    Implements the k-wise prefix filter of Wang et al. (2016). Each rare token is its own
    signature. Each class of frequent tokens is hash-partitioned into groups, and any k tokens in
    a group form a signature. Larger sets use more groups, which keeps the signature count
    proportional to set size; two sets match using the group count of the smaller one.

    Also returns, for each signature, the minimum number of this set's tokens that a candidate
    must be missing if that is their first shared signature.
    """
    min_overlap = math.ceil(threshold * len(tokens))
    max_missing = len(tokens) - min_overlap
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    if len(tokens) and np.count_nonzero(levels) >= min_overlap:
        order = np.argsort(levels, kind="stable")
        n_groups = _signature_group_count(min_overlap, threshold)
        while n_groups <= _signature_group_count(len(tokens), threshold):
            parts += _prefix_combinations(
                tokens[order], levels[order], max_missing, n_groups
            )
            n_groups = max(1, 2 * n_groups)
    signatures, n_missing = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((n_missing, signatures))
    order = order[run_starts(signatures[order])]
    return signatures[order].view(np.int64), n_missing[order]


def similarity_matrix(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Compute pairwise Jaccard similarity of non-empty sets, zeroing values below the threshold."""
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = run_starts(tokens[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlap = np.zeros((len(sets), len(sets)), dtype=np.int64)
    splits = np.flatnonzero(run_starts(columns // _TOKENS_PER_PRODUCT))[1:]
    for rows, cols in zip(
        np.split(set_ids, splits), np.split(columns, splits), strict=True
    ):
        incidence = np.zeros((len(sets), _TOKENS_PER_PRODUCT), dtype=np.float32)
        incidence[rows, cols % _TOKENS_PER_PRODUCT] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    union = sizes[:, None] + sizes - overlap
    return (
        overlap
        / union
        * (overlap * threshold.denominator >= union * threshold.numerator)
    )


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix by its connected component's lowest index."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(roots)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _signature_group_count(size: int, threshold: Fraction) -> int:
    """Return the number of signature groups, or 0 if only single-token signatures can be used.

    The count is a power of two and is non-decreasing in set size. A candidate can contain one
    token per pair group and two per triple group without sharing a signature. This group count
    keeps the total of those tokens below the required overlap.
    """
    min_overlap = math.ceil(threshold * size)
    return 1 << min(size - min_overlap + 1, (min_overlap - 1) // 3).bit_length() >> 1


def _prefix_combinations(
    tokens: np.ndarray, levels: np.ndarray, max_missing: int, n_groups: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Generate the signatures of a prefix, with their missing-token counts.

    The prefix is extended until a set that shares none of its signatures must be missing more
    than ``max_missing`` tokens.
    """
    arity = 1 + np.searchsorted(_CLASS_LEVELS, levels, side="right") * (n_groups > 0)
    groups = arity * n_groups + (tokens % max(n_groups, 1)).astype(np.int64)
    group_order = np.argsort(groups, kind="stable")
    ranks = np.empty_like(groups)
    ranks[group_order] = positions_in_runs(groups[group_order])
    completes_signature = ranks >= arity - 1
    n_missing = np.cumsum(completes_signature) - completes_signature
    # Tokens unique to one document count toward the prefix length but need not be indexed.
    prefix = group_order[((n_missing <= max_missing) & (levels > 0))[group_order]]
    tokens, arity, ranks, n_missing = (
        arr[prefix] for arr in (tokens, arity, ranks, n_missing)
    )
    parts = []
    for k in sorted_distinct(arity):
        for offsets in combinations(range(1, ranks[arity == k].max() + 1), k - 1):
            last_idx = np.flatnonzero((arity == k) & (ranks >= max(offsets, default=0)))
            signatures = tokens[last_idx]
            for offset in offsets:
                signatures = _extend_hashes(signatures, tokens[last_idx - offset])
            parts.append((signatures, n_missing[last_idx]))
    return parts


def _extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the next element."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) + next_hashes

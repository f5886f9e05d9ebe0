"""Helpers for processing text in size-bounded batches in Python workers."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placelight.functions.vectors import flatten_lists


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens in order, each with its source row index and vocabulary code."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``; an oversized row gets its own batch."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            n_fit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
                - 1
                - start
            )
            n_rows = int(np.clip(n_fit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    row_indices, words = flatten_lists(pc.ascii_split_whitespace(texts))
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        row_indices = row_indices[is_nonempty]
        words = words.filter(is_nonempty)
    encoded = words.dictionary_encode()
    return TokenizedTexts(row_indices, encoded.indices.to_numpy(), encoded.dictionary)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values in a sorted array."""
    is_start = np.ones(len(sorted_values), dtype=bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers; several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    positions = np.arange(len(sorted_values))
    return positions - np.maximum.accumulate(
        np.where(run_starts(sorted_values), positions, 0)
    )

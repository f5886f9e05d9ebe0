"""Vector operations on array columns, and conversions between Arrow and NumPy."""

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (``lit`` makes one per element)."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def vector_sum(column: str, dim: int, weight_col: str | None = None) -> Column:
    """Aggregate vectors by element-wise sum, optionally weighted by ``weight_col``.

    Uses built-in sums so Spark can apply map-side partial aggregation. Null vectors are ignored.
    """
    factor = f" * `{weight_col}`" if weight_col else ""
    sums = ", ".join(
        f"coalesce(sum(`{column}`[{index}]{factor}), 0)" for index in range(dim)
    )
    return F.expr(f"array({sums})").cast("array<double>")


def is_finite_vector(vector: Column, dim: int) -> Column:
    """Check if the vector has exactly ``dim`` elements and none are null, NaN or infinite."""
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (F.size(vector) == dim) & all_finite


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list column into parent row indices and values, preserving order."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix, one row per list. Null lists become zero rows."""
    matrix = np.zeros((len(vectors), dim))
    row_indices, values = flatten_lists(vectors)
    if len(values):
        matrix[row_indices[::dim]] = values.to_numpy().reshape(-1, dim)
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column, one list per row."""
    num_rows, dim = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * dim
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

"""Element-wise sums of fixed-size NumPy arrays computed from a DataFrame's record batches."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CELLS = [f"cell_{i}" for i in range(16)]


def sum_arrays(
    frame: DataFrame,
    summands: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Apply ``summands`` to each record batch and sum the resulting arrays across all batches.

    Each task computes a partial sum and splits it into small chunks, which Spark aggregates by
    chunk ID. No single task has to merge all the partial sums, and the size of the collected
    result depends only on ``shapes``, not on the size of the input.
    """
    sizes = [math.prod(shape) for shape in shapes]
    buffer_shape = (math.ceil(sum(sizes) / len(_CELLS)), len(_CELLS))

    def unpack(chunks: np.ndarray) -> list[np.ndarray]:
        parts = np.split(chunks.reshape(-1), np.cumsum(sizes))
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=False)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.zeros(buffer_shape)
        for batch in batches:
            for total, summand in zip(unpack(chunks), summands(batch), strict=True):
                total += summand
        nonzero_ids = np.flatnonzero(chunks.any(axis=1))
        yield pa.record_batch([nonzero_ids, *chunks[nonzero_ids].T], ["chunk", *_CELLS])

    schema = ", ".join(["chunk long", *(f"{name} double" for name in _CELLS)])
    ids, *columns = (
        frame.mapInArrow(sum_partition, schema).groupBy("chunk").sum(*_CELLS).toArrow()
    )
    totals = np.zeros(buffer_shape)
    totals[ids.to_numpy()] = np.column_stack([column.to_numpy() for column in columns])
    return unpack(totals)

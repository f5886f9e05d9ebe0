"""Exact k-nearest-neighbour search by cosine similarity."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from placelight.functions.vectors import to_matrix, normalize_rows
from placelight.operators.ranking import with_global_row_number, top_k
from placelight.sources.scratch import materialize


def top_cosine_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str,
    query_key: str,
    decimals: int = 9,
    queries_per_pass: int = 1024,
) -> DataFrame:
    """Return the ``k`` nearest rows per query with their ``similarity`` and ``match_rank``.

    Both DataFrames need a ``vector`` column. A zero vector has similarity 0 to every vector.
    Similarities are rounded to ``decimals``, and ties are broken by ascending ``key``, which must
    be numeric.

    The vectors are not shuffled: each task scores its partition against the broadcast queries and
    emits at most ``k`` rows per query. Each batch of ``queries_per_pass`` queries takes one scan.
    """
    schema = StructType([queries.schema[query_key], vectors.schema[key]])
    schema.add("similarity", DoubleType())
    vectors, queries = vectors.select(key, "vector"), queries.select(
        query_key, "vector"
    )

    def search_batch(batch: pa.Table) -> DataFrame:
        return _top_k_per_partition(vectors, batch, k, decimals, schema)

    first_batch = queries.limit(queries_per_pass + 1).toArrow()
    if first_batch.num_rows <= queries_per_pass:
        candidate_df = search_batch(first_batch)
    else:
        batches = _blocks(queries, query_key, queries_per_pass)
        candidate_df = reduce(
            DataFrame.union,
            (materialize(search_batch(batch), "leaders") for batch in batches),
        )
    return top_k(
        candidate_df, [F.desc("similarity"), key], k, "match_rank", by=[query_key]
    )


def _blocks(queries: DataFrame, query_key: str, batch_size: int) -> Iterator[pa.Table]:
    numbered_df = materialize(
        with_global_row_number(queries, [query_key], "place"), "queries"
    )
    for start in range(0, numbered_df.count(), batch_size):
        yield numbered_df.filter(
            F.col("place").between(start, start + batch_size - 1)
        ).toArrow()


def _top_k_per_partition(
    vectors: DataFrame, queries: pa.Table, k: int, decimals: int, schema: StructType
) -> DataFrame:
    dim = len(queries["vector"][0]) if queries.num_rows else 0
    query_ids = queries.column(0).combine_chunks()
    normalized_queries = normalize_rows(to_matrix(queries["vector"], dim))
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(normalized_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_keys = best_scores = None
        for batch in batches:
            scores = (
                broadcast_queries.value
                @ normalize_rows(to_matrix(batch["vector"], dim)).T
            )
            # Adding zero turns a rounded -0.0 into 0.0.
            scores = scores.round(decimals) + 0.0
            keys = np.broadcast_to(batch.column(0).to_numpy(), scores.shape)
            if best_keys is not None:
                keys = np.hstack([best_keys, keys])
                scores = np.hstack([best_scores, scores])
            best_keys, best_scores = _top_k_per_row(keys, scores, k)
        if best_keys is not None:
            match_query_ids = query_ids.take(
                np.arange(len(query_ids)).repeat(best_keys.shape[1])
            )
            yield pa.record_batch(
                [match_query_ids, best_keys.ravel(), best_scores.ravel()], schema.names
            )

    return vectors.filter(F.lit(len(query_ids) > 0)).mapInArrow(
        search_partition, schema
    )


def _top_k_per_row(
    keys: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    k = min(k, scores.shape[1])
    top_indices = np.empty((len(scores), k), dtype=np.intp)
    for i, (row_keys, row_scores) in enumerate(zip(keys, scores, strict=True)):
        candidates = np.flatnonzero(row_scores >= np.partition(row_scores, -k)[-k])
        top_indices[i] = candidates[
            np.lexsort((row_keys[candidates], -row_scores[candidates]))[:k]
        ]
    return np.take_along_axis(keys, top_indices, 1), np.take_along_axis(
        scores, top_indices, 1
    )

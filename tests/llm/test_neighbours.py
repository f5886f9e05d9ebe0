"""Tests for Hilbert keys and for the Hilbert curve k-NN search against brute force."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placelight.llm import queries
from placelight.llm.neighbours import HilbertKnnSearch, hilbert_keys
from placelight.operators.bounded import create_local_dataframe
from tests.llm.corpus import write_rows
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(
        list(itertools.product(range(1 << bits), repeat=n_axes)), dtype=np.uint8
    )
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1)
    ) == {1}


@pytest.mark.parametrize(
    "noise, widest", [(0.2, 1), (100, 12)], ids=["clustered", "uniform"]
)
def test_recall_generalizes_beyond_probe_queries(spark, noise, widest):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 32))
    vectors = centroids[rng.integers(0, 150, 3000)] + noise * rng.normal(
        size=(3000, 32)
    )
    embeddings = create_local_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    result = HilbertKnnSearch(block_rows=32, max_probes=60).search(
        embeddings, F.col("vec_id") % 10 == 0
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 10)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    matches = sorted(result.matches.collect())
    assert [row[:2] for row in matches] == list(
        itertools.product(range(0, 3000, 10), range(1, 6))
    )
    assert [row.score for row in matches] == pytest.approx(
        [similarities[row[::2]] for row in matches]
    )
    assert len(ground_truth & {row[::2] for row in matches}) >= 0.92 * len(ground_truth)
    assert result.recall >= 0.97
    assert result.reach <= widest


def test_handles_ties_duplicates_and_invalid_vectors(spark, tmp_path):
    rows = [(vec_id, [1, 0]) for vec_id in range(1000, 1101)]
    rows += [
        (0, [0, 1]),
        (0, [0, 1]),
        (9, [0, 4]),
        (8, [0, 2]),
        (7, [3, 4]),
        (6, [0, -1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [0, 1, 0],
    ]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [0, 1])
    ]
    data_dir = write_rows(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, rows)
    matches = queries.embedding_neighbours(spark, data_dir)
    neighbours = {
        0: [(8, 1.0), (9, 1.0), (7, 0.8), (1000, 0.0), (1001, 0.0)],
        1000: [(vec_id, 1.0) for vec_id in range(1001, 1006)],
        1050: [(vec_id, 1.0) for vec_id in range(1000, 1005)],
        1100: [(vec_id, 1.0) for vec_id in range(1000, 1005)],
    }
    expected = [
        (query_id, rank, *hit)
        for query_id in neighbours
        for rank, hit in enumerate(neighbours[query_id], 1)
    ]
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert matches.dtypes == list(expected_dtypes.items())
    assert_same_rows(matches.collect(), expected)


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(0, [2]), (1, [-1])], [(0, 1, 1, -1.0)])]
)
def test_handles_fewer_than_k_candidates(spark, tmp_path, rows, expected):
    data_dir = write_rows(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, rows)
    assert_same_rows(queries.embedding_neighbours(spark, data_dir).collect(), expected)

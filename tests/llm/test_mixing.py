"""Tests for per-source targets, the dual solver, and rounding sampling rates to copy counts."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelight.llm import mixing, queries
from placelight.operators.bounded import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, split_on_whitespace, write_documents
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    "sizes, weights, volume, targets",
    [
        ([100, 100, 200], [3, 1, 2], 0.75, [150, 50, 100]),
        ([10, 90, 300], [3, 1, 2], 1.5, [20, 180, 400]),
        ([0, 100, 100], [3, 1, 0], 1.5, [0, 200, 0]),
        ([], [], 1.5, []),
    ],
)
def test_capped_targets_redistribute_shortfall(sizes, weights, volume, targets):
    assert mixing.capped_targets(sizes, weights, volume, 2) == targets


def dual_sums(sources, sizes, features, levels, tilt) -> mixing.DualSums:
    log_excess = levels[sources] + features @ tilt - np.log(2)
    tokens = (
        np.eye(len(levels))[sources].T * sizes * 2 * np.exp(np.minimum(log_excess, 0))
    )
    design_matrix = np.column_stack([np.ones(len(sizes)), features])
    hessian = np.einsum(
        "sd,da,db->sab", tokens * (log_excess <= 0), design_matrix, design_matrix
    )
    return mixing.DualSums(
        tokens @ (1 + np.maximum(log_excess, 0)), tokens @ design_matrix, hessian
    )


def test_solver_meets_source_targets_with_conflicting_moment_constraints():
    for seed in range(300):
        rng = np.random.default_rng(seed)
        n_documents = rng.choice([1, 3, 10, 200])
        n_sources = rng.integers(1, 8)
        sources = rng.integers(0, n_sources, n_documents)
        sizes = np.floor(rng.lognormal(4, 2, n_documents))
        features = rng.normal(rng.choice([0, 0, 1]), 1, (n_documents, seed % 3))
        totals = np.bincount(sources, sizes, n_sources).astype(int).tolist()
        weights = rng.integers(0, 4, n_sources).tolist()
        targets = mixing.capped_targets(
            totals, weights, rng.choice([0.1, 1.5, 1.99]), 2
        )
        compute_sums = partial(dual_sums, sources, sizes, features)
        solution = mixing.solve_dual(compute_sums, totals, targets, seed % 3, 2, 0.01)
        assert compute_sums(*solution).gradient[:, 0] == pytest.approx(
            targets, rel=1e-5
        )


def test_rates_are_exponentially_tilted_to_target_mean(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "ab"[doc_id % 2], rng.randint(5, 50), rng.random())
        for doc_id in range(600)
    ]
    mix = mixing.mix_sources(
        create_local_dataframe(
            spark, rows, "doc_id long, source string, n long, quality double"
        ),
        F.col("n"),
        {"a": 1, "b": 3},
        max_copies=9,
        moments=[mixing.MomentConstraint(F.col("quality"), 0.6)],
    )
    rates = np.array([row.rate for row in sorted(mix.plan.collect())])
    _, _, sizes, qualities = map(np.array, zip(*rows, strict=True))
    assert (rates * sizes)[1::2].sum() == pytest.approx(0.75 * sizes.sum(), rel=1e-5)
    assert np.average(qualities, weights=rates * sizes) == pytest.approx(0.6, abs=0.002)
    design_matrix = np.column_stack([np.ones(600), np.arange(600) % 2, qualities])
    assert np.linalg.lstsq(design_matrix, np.log(rates))[1] < 1e-12


def test_mix_approximates_targets_on_edge_cases(spark, tmp_path):
    rng = random.Random(3)
    sources = ["Z", "a", "é", "𝒜", None]
    rows = [
        (
            doc_id,
            "word " * rng.randint(1, 60),
            None,
            rng.choices(sources, [9, 30, 20, 30, 11])[0],
        )
        for doc_id in range(500)
    ]
    rows += [(500 + i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (None, "no id", None, "a")]
    data_dir = write_documents(tmp_path, rows)
    plan = queries.source_mix(spark, data_dir).collect()

    assert_same_rows(
        [row[:2] for row in plan],
        [(row[0], len(split_on_whitespace(row[1]))) for row in rows],
    )
    sizes = [
        sum(row.size for row in plan if row.source == source) for source in sources
    ]
    targets = mixing.capped_targets(sizes, [3, 1, 2, 3, 1], 1.5, 2)
    for source, size, target in zip(sources, sizes, targets, strict=True):
        source_rows = [row for row in plan if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=30)
    assert all(row.taken == row.copies * row.size for row in plan)
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    assert max(row.copies for row in plan) == 2

    documents = queries.read_corpus_table(spark, data_dir, "documents")
    mixed_df = queries.training_mix(documents).documents
    assert mixed_df.dtypes == documents.dtypes
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    assert not any(
        node in physical_plan(mixed_df) for node in ("partitioning", "Python", "Arrow")
    )


@pytest.mark.parametrize("volume", [0.5, 1.2, 1.8])
def test_sources_meet_targets_despite_heavily_duplicated_row(spark, volume):
    rng = random.Random(4)
    weights = dict.fromkeys("abcdefghijkl", 1)
    sizes = [rng.randint(1, 19) for _ in range(200)]
    source_rows = [*enumerate(sizes), *[(999, 10)] * 100]
    rows = [
        (1000 * n + local_id, source, size)
        for n, source in enumerate(weights)
        for local_id, size in source_rows
    ]
    documents = create_local_dataframe(
        spark, rows, "doc_id long, source string, n long"
    )
    plan = mixing.mix_sources(
        documents, F.col("n"), weights, volume=volume, max_copies=2
    ).plan
    sampled_sizes = [row[1] for row in plan.groupBy("source").sum("taken").collect()]
    assert sampled_sizes == pytest.approx(
        [volume * (sum(sizes) + 1000)] * len(weights), abs=11
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_empty_or_blank_corpus_samples_no_documents(spark, tmp_path, rows):
    plan = queries.source_mix(spark, write_documents(tmp_path, rows)).collect()
    assert sorted(row[:5] for row in plan) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows
    ]

"""Tests for LSI shuffle volume: partial aggregation, token encoding and vector precision."""

import numpy as np
import pyarrow as pa
import pytest

from placelight.operators.bounded import create_local_dataframe
from placelight.reviews import count_matrix
from placelight.reviews.count_matrix import CountMatrix, TokenVectors
from placelight.reviews.lsi import LsiSolver, fit_lsi
from placelight.reviews.token_blocks import TokenBlocks, read_blocks
from placelight.session import session_settings

DOCUMENT_SCHEMA = "review_id long, tokens array<string>"
VECTOR_SCHEMA = "token string, vector array<double>"


@pytest.fixture
def scans(monkeypatch) -> list:
    """Capture each DataFrame that co-locates reviews with their rare-token rows during a test."""
    captured_dfs = []
    original_with_rows = TokenBlocks.with_rows

    def spy_with_rows(blocks, token_df):
        captured_dfs.append(original_with_rows(blocks, token_df))
        return captured_dfs[-1]

    monkeypatch.setattr(TokenBlocks, "with_rows", spy_with_rows)
    return captured_dfs


def test_partial_sum_count_scales_with_cores_not_input_partitions(
    spark, scans, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    documents = [["common", "rare"][: 1 + n % 2] for n in range(100)]
    reviews_df = create_local_dataframe(
        spark, list(enumerate(documents)), DOCUMENT_SCHEMA
    ).repartition(3 * n_cores)
    common_tokens = pa.array(["common"])
    original_sum_arrays = count_matrix.sum_arrays

    def spy_sum_arrays(df, *args):
        scans.append(df)
        return original_sum_arrays(df, *args)

    monkeypatch.setattr(count_matrix, "sum_arrays", spy_sum_arrays)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(3 * n_cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rare_df = create_local_dataframe(spark, [("rare", [2.0])], VECTOR_SCHEMA)
    with session_settings(spark, shuffle_conf):
        for token_df, expected in ((None, 100), (rare_df, 500)):
            basis = TokenVectors(common_tokens, np.ones((1, 1)), token_df)
            assert (
                CountMatrix(reviews_df, common_tokens, token_df)
                .gram_times(basis)[1]
                .item()
                == expected
            )
        assert [scan.rdd.getNumPartitions() for scan in scans] == [n_cores, 2 * n_cores]


@pytest.mark.parametrize("n_common", [1 << 15, (1 << 15) + 1])
def test_token_blocks_encode_common_tokens_and_round_trip_reviews(spark, n_common):
    vocabulary = [f"w{i}" for i in range(n_common)]
    documents = [
        ["w1", "rare", vocabulary[-1], "once", "w1"],
        ["rare"],
        ["w0", None],
        ["w2"],
        [],
        None,
    ]
    reviews_df = create_local_dataframe(
        spark, list(enumerate(documents)), DOCUMENT_SCHEMA
    )
    common_tokens = pa.array(vocabulary)
    rare_df = create_local_dataframe(spark, [("rare", [1.0])], VECTOR_SCHEMA)
    block_table = (
        TokenBlocks(reviews_df, "review_id", common_tokens, rare_df)
        .with_rows(rare_df)
        .toArrow()
    )

    shuffled_tokens = [
        row["tokens"] or [] for row in block_table.to_pylist() if row["_block"] >= 0
    ]
    assert {token for tokens in shuffled_tokens for token in tokens} == {
        "rare",
        "once",
        None,
    }
    decoded_reviews = [
        (row["review_id"], row["tokens"])
        for _, block in read_blocks(iter(block_table.to_batches(2)), common_tokens)
        for batch in block
        for row in batch.to_pylist()
    ]
    assert sorted(decoded_reviews) == list(enumerate(documents))


@pytest.mark.parametrize(("tolerance", "element"), [(1e-3, "float"), (1e-6, "double")])
def test_shuffle_omits_initial_vectors_and_selects_precision_by_tolerance(
    spark, scans, tolerance, element
):
    vocabulary = [f"w{i}" for i in range(12)]
    counts = np.random.default_rng(1).poisson(0.7, (40, len(vocabulary)))
    documents = [np.repeat(vocabulary, row).tolist() for row in counts]
    reviews_df = create_local_dataframe(
        spark, list(enumerate(documents)), DOCUMENT_SCHEMA
    )
    model = fit_lsi(
        reviews_df, 3, LsiSolver(leading_tokens=2, common_tokens=4, tolerance=tolerance)
    )
    assert [dict(scan.dtypes).get("vector") for scan in scans] == [
        None,
        f"array<{element}>",
    ]
    assert model.singular_values == pytest.approx(
        np.linalg.svd(counts).S[:3], rel=1e-10
    )
    assert dict(model.loadings.rare.dtypes)["vector"] == "array<double>"


def test_gram_times_reduces_precision_only_for_tail_tokens(spark):
    vocabulary = [f"w{i:04d}" for i in range(1200)]
    rng = np.random.default_rng(2)
    counts = rng.poisson(0.2, (30, len(vocabulary)))
    dense_basis = rng.uniform(size=(len(vocabulary), 3))
    documents = [np.repeat(vocabulary, row).tolist() for row in counts]
    reviews_df = create_local_dataframe(
        spark, list(enumerate(documents)), DOCUMENT_SCHEMA
    )
    vectors = list(zip(vocabulary, dense_basis.tolist(), strict=True))
    rare_df = create_local_dataframe(spark, vectors[1100:], VECTOR_SCHEMA)
    basis = TokenVectors(pa.array(vocabulary[:1100]), dense_basis[:1100], rare_df)
    gram_product, projected_gram = CountMatrix(
        reviews_df, basis.tokens, rare_df
    ).gram_times(basis, np.float32)

    actual = np.array(
        [row.vector for row in sorted(gram_product.to_frame(spark).collect())]
    )
    expected = counts.T @ (counts @ dense_basis)
    assert projected_gram == pytest.approx(dense_basis.T @ expected, rel=1e-12)
    assert actual[:1024] == pytest.approx(expected[:1024], rel=1e-12)
    assert actual == pytest.approx(expected, rel=2e-7)

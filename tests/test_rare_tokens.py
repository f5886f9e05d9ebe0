"""Test LSI on a vocabulary too large to broadcast: only reviews with rare tokens are shuffled."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from placelight.operators.bounded import create_local_dataframe
from placelight.reviews import index, similarity
from placelight.reviews.count_matrix import CountMatrix, TokenVectors
from placelight.reviews.lsi import LsiSolver, fit_lsi
from placelight.reviews.token_blocks import TokenBlocks
from placelight.session import session_settings
from placelight.sources.scratch import materialize
from placelight.sources.warehouse import Warehouse
from tests.support import physical_plan, write_table

JOIN_SOLVER = LsiSolver(leading_tokens=6, common_tokens=8)
WORDS = "bill fees wait kind rude nurse parking history".split()
N_REVIEWS, N_MIXED = 150, 13


@pytest.fixture(scope="module")
def documents(spark):
    """Build reviews of common tokens, adding a rare token to twelve and a unique token to one."""
    rng = np.random.default_rng(3)
    texts = [rng.choice(WORDS, 12).tolist() for _ in range(N_REVIEWS)]
    for review_id in range(N_MIXED - 1):
        texts[review_id] += [f"rare{review_id % 4}"] * (1 + review_id % 3)
    texts[N_MIXED - 1].append("once")
    df = create_local_dataframe(
        spark, list(enumerate(texts)), "review_id long, tokens array<string>"
    )
    return materialize(df, "documents")


@pytest.fixture(scope="module")
def models(documents):
    """Fit the same LSI model twice: with joins for the rare tokens, and with the direct solver."""
    return fit_lsi(documents, 5, JOIN_SOLVER), fit_lsi(documents, 5)


@pytest.fixture
def labelled(spark, tmp_path):
    # Synthetic test data.
    review = {
        "unit_id": 1,
        "comment_text": "bill fees bill wait fees nurse",
        "topics": "billing",
    }
    write_table(tmp_path, "labelled_reviews", [review])
    return Warehouse(spark, str(tmp_path)).read("labelled_reviews")


@pytest.fixture
def joined_reviews(models, documents, monkeypatch) -> set[int]:
    """Record the row counts of the tokenized review DataFrames joined during a test."""
    row_counts = set()
    original_join = type(documents).join

    def join_spy(left, *args, **kwargs):
        if {"review_id", "tokens"} <= set(left.columns):
            row_counts.add(left.count())
        return original_join(left, *args, **kwargs)

    monkeypatch.setattr(type(documents), "join", join_spy)
    return row_counts


def assert_same_scores(actual_df, expected_df) -> None:
    actual_scores, expected_scores = (
        dict(matches_df.select("review_id", "similarity_score").collect())
        for matches_df in (actual_df, expected_df)
    )
    assert len(actual_scores) == N_REVIEWS
    assert actual_scores == pytest.approx(expected_scores, abs=1e-5)


def test_chained_matrix_products_use_single_map_in_arrow(models):
    loadings = models[0].loadings
    product = loadings.times(2 * np.eye(5)).times(np.eye(5)[:, :2])
    assert physical_plan(product.rare).count("MapInArrow") == 1
    before, after = (
        np.array([row.vector for row in sorted(vectors.rare.collect())])
        for vectors in (loadings, product)
    )
    assert after == pytest.approx(2 * before[:, :2])


def test_fit_and_project_join_only_reviews_with_rare_tokens(
    models, documents, joined_reviews
):
    actual, expected = (
        np.array(
            [[row.count_norm, *row.vector] for row in sorted(vectors_df.collect())]
        )
        for vectors_df in (
            fit_lsi(documents, 5, JOIN_SOLVER).project(documents),
            models[1].project(documents),
        )
    )
    assert joined_reviews == {N_MIXED}
    assert actual[:, 0] == pytest.approx(expected[:, 0])
    assert np.allclose(actual @ actual.T, expected @ expected.T)


def test_indexing_joins_only_reviews_with_rare_tokens(
    models, documents, labelled, joined_reviews, tmp_path, monkeypatch
):
    monkeypatch.setattr(index, "fit_lsi", partial(fit_lsi, solver=JOIN_SOLVER))
    review_index = index.ReviewIndex.build(documents, str(tmp_path / "index"), 5)
    expected_df = similarity.find_matches_by_lsi(
        models[1], documents, labelled, ["billing"]
    )
    assert_same_scores(
        review_index.search(labelled, "billing", ["absent"]), expected_df
    )
    assert joined_reviews == {N_MIXED}


def test_keyword_search_joins_only_reviews_with_rare_tokens(
    models, documents, joined_reviews
):
    actual_df, expected_df = (
        similarity.find_matches_by_keywords(
            model, model.project(documents), ["bill", "fees"]
        )
        for model in models
    )
    assert_same_scores(actual_df, expected_df)
    assert joined_reviews == {N_MIXED}


def test_topic_search_joins_only_reviews_with_rare_tokens(
    models, documents, labelled, joined_reviews
):
    actual_df, expected_df = (
        similarity.find_matches_by_lsi(model, documents, labelled, ["billing"])
        for model in models
    )
    assert_same_scores(actual_df, expected_df)
    assert joined_reviews == {N_MIXED}


def test_token_vectors_are_shuffled_per_block_not_per_review(spark, monkeypatch):
    tokens = ["common", "rare0", "rare1", "rare2"]
    texts = [["common", tokens[1 + n % 3]] for n in range(60)] + [
        [*tokens, "once"],
        ["common"],
        [],
    ]
    documents_df = create_local_dataframe(
        spark, list(enumerate(texts)), "review_id long, tokens array<string>"
    )
    dense_basis = np.random.default_rng(0).normal(size=(4, 3))
    rare_vectors = list(zip(tokens[1:], dense_basis[1:].tolist(), strict=True))
    rare_vectors_df = create_local_dataframe(
        spark, rare_vectors, "token string, vector array<double>"
    )
    shuffled_vector_counts = []
    original_with_rows = TokenBlocks.with_rows

    def with_rows_spy(blocks, rare_df):
        combined_df = original_with_rows(blocks, rare_df)
        shuffled_vector_counts.append(combined_df.filter("vector IS NOT NULL").count())
        return combined_df

    monkeypatch.setattr(TokenBlocks, "with_rows", with_rows_spy)
    basis = TokenVectors(pa.array(tokens[:1]), dense_basis[:1], rare_vectors_df)
    # Use a tiny Arrow batch size so that blocks and per-token partial sums span multiple batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        gram_product, reduced_gram = CountMatrix(
            documents_df, basis.tokens, rare_vectors_df
        ).gram_times(basis)
    counts = np.array([[text.count(token) for token in tokens] for text in texts])
    expected = counts.T @ counts @ dense_basis
    assert np.allclose(
        [row.vector for row in sorted(gram_product.to_frame(spark).collect())], expected
    )
    assert np.allclose(reduced_gram, dense_basis.T @ expected)
    assert len(shuffled_vector_counts) == 1 and 3 <= shuffled_vector_counts[0] <= 5


@pytest.fixture
def joined_loadings(models, documents, monkeypatch) -> list[set[str]]:
    """Record the tokens in each loadings DataFrame joined to query tokens during a test."""
    token_sets = []
    original_join = type(documents).join

    def join_spy(left, right, on=None, how=None):
        if "is_common" in right.columns and how == "left":
            token_sets.append({row.token for row in right.collect()})
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(documents), "join", join_spy)
    return token_sets


def test_keyword_search_shuffles_only_keyword_loadings(
    models, documents, joined_loadings
):
    similarity.find_matches_by_keywords(
        models[0], models[1].project(documents), ["bill", "rare1"]
    )
    assert joined_loadings == [{"bill", "rare1"}]


def test_topic_search_shuffles_only_example_token_loadings(
    models, documents, labelled, joined_loadings
):
    similarity.find_matches_by_lsi(models[0], documents, labelled, ["billing"])
    assert joined_loadings == [{"bill", "fees", "wait", "nurse"}]

"""Test the vocabulary, topic models and similarity search, with a dense NumPy SVD as reference."""

import csv
import itertools
import shutil
from collections import Counter

import numpy as np
import pytest

from placelight.cli import main
from placelight.operators.bounded import create_local_dataframe
from placelight.queries import reviews as queries
from placelight.reviews import lda
from placelight.reviews.index import ReviewIndex
from placelight.reviews.lsi import ConvergenceError, LsiModel, LsiSolver, fit_lsi
from placelight.sources.warehouse import Warehouse
from tests.support import run_sql_definition, collect_sorted_rows, run_sql

DOCUMENT_SCHEMA = "review_id long, tokens array<string>"

# Direct solve over all tokens; iterative with broadcast vectors; iterative with joins as well.
SOLVERS = {
    "direct": LsiSolver(),
    "broadcast": LsiSolver(leading_tokens=60),
    "joined": LsiSolver(leading_tokens=60, common_tokens=80),
}


class DenseLsi:
    """Exact reference LSI model, computed from tokenized reviews with a dense SVD."""

    def __init__(self, documents: dict[int, list[str]], n_topics: int = 50):
        token_counts = Counter(
            token for tokens in documents.values() for token in tokens
        )
        self.tokens = sorted(
            token for token, count in token_counts.items() if count > 1
        )
        self.ids = sorted(documents)
        self.counts = np.array(
            [self.count(documents[review_id]) for review_id in self.ids]
        )
        _, singular_values, topics = np.linalg.svd(self.counts, full_matrices=False)
        self.values = singular_values[singular_values > 1e-9][:n_topics]
        self.loadings = topics[: len(self.values)].T
        self.vectors = self.counts @ self.loadings

    @classmethod
    def of_tables(cls, data_dir: str, review_ids: set[int] | None = None) -> "DenseLsi":
        rows = run_sql_definition(data_dir, "review_tokens")
        return cls(
            {
                key: tokens
                for key, _, tokens in rows
                if review_ids is None or key in review_ids
            }
        )

    def count(self, tokens: list[str]) -> np.ndarray:
        token_counts = Counter(tokens)
        return np.array([token_counts[token] for token in self.tokens], dtype=float)

    def similarities(self, data_dir: str, topic: str) -> dict[int, float]:
        labelled_rows = run_sql(
            data_dir, "SELECT topics, comment_text FROM labelled_reviews"
        )[1]
        example_text = " ".join(
            text or "" for topics, text in labelled_rows if topic in (topics or "")
        )
        return self.cosines(
            [token.decode() for token in example_text.lower().encode().split()]
        )

    def cosines(self, tokens: list[str]) -> dict[int, float]:
        query_vector = self.count(tokens) @ self.loadings
        norm_products = np.linalg.norm(self.vectors, axis=1) * np.linalg.norm(
            query_vector
        )
        return dict(
            zip(
                self.ids,
                self.vectors @ query_vector / np.maximum(norm_products, 1e-6),
                strict=True,
            )
        )


def assert_top_match_scores(matches, expected_scores: dict[int, float]) -> None:
    matches = sorted(matches, key=lambda row: (-row.similarity_score, row.review_id))
    scores = [row.similarity_score for row in matches]
    assert [row.match_rank for row in matches] == list(
        range(1, min(200, len(expected_scores)) + 1)
    )
    assert scores == pytest.approx(
        [expected_scores[row.review_id] for row in matches], abs=2e-3
    )
    assert scores == pytest.approx(
        sorted(expected_scores.values(), reverse=True)[:200], abs=2e-3
    )


@pytest.fixture(scope="module")
def corpus() -> dict[int, list[str]]:
    """Build Zipf-distributed texts: a third duplicates, one empty, one long with only rare tokens."""
    rng = np.random.default_rng(4)
    texts = [
        [f"w{n}" for n in rng.zipf(1.5, size=rng.integers(1, 30))] for _ in range(300)
    ]
    texts += [texts[0]] * 150 + [[], ["once"], [f"rare{n}" for n in range(150)] * 2]
    return dict(enumerate(texts))


@pytest.mark.parametrize("solver", SOLVERS)
def test_lsi_matches_dense_svd(spark, corpus, tmp_path, solver):
    documents_df = create_local_dataframe(spark, list(corpus.items()), DOCUMENT_SCHEMA)
    fit_lsi(documents_df, 8, SOLVERS[solver]).save(str(tmp_path))
    model = LsiModel.load(spark, str(tmp_path))
    reference = DenseLsi(corpus, 8)

    assert (model.loadings.rare is not None) == (solver == "joined")
    assert model.singular_values == pytest.approx(reference.values, rel=1e-5)
    assert model.energy_shares == pytest.approx(
        reference.values**2 / (reference.counts**2).sum(), rel=1e-5
    )
    projected_rows = sorted(model.project(documents_df).collect())
    ids, norms, vectors = map(np.array, zip(*projected_rows, strict=True))
    assert ids.tolist() == reference.ids
    assert norms == pytest.approx(np.linalg.norm(reference.counts, axis=1))
    assert np.abs(vectors) == pytest.approx(np.abs(reference.vectors), abs=0.01)


@pytest.mark.parametrize(
    "solver", [LsiSolver(), LsiSolver(leading_tokens=1, common_tokens=2)]
)
def test_topic_count_is_capped_at_matrix_rank(spark, solver):
    texts = [["a", "b", "c"]] * 3 + [["d", "e"]] * 2
    model = fit_lsi(
        create_local_dataframe(spark, list(enumerate(texts)), DOCUMENT_SCHEMA),
        4,
        solver,
    )
    assert model.singular_values == pytest.approx([3, 2])


def test_fit_lsi_raises_when_not_converged(spark, corpus):
    documents_df = create_local_dataframe(spark, list(corpus.items()), DOCUMENT_SCHEMA)
    with pytest.raises(ConvergenceError):
        fit_lsi(
            documents_df, 8, LsiSolver(leading_tokens=5, tolerance=1e-7, max_scans=2)
        )


def test_empty_vocabulary_produces_empty_vectors(spark):
    documents_df = create_local_dataframe(
        spark, [(1, ["once"]), (2, [])], DOCUMENT_SCHEMA
    )
    assert collect_sorted_rows(fit_lsi(documents_df).project(documents_df)) == [
        (1, 0.0, []),
        (2, 0.0, []),
    ]


def test_topic_terms_have_largest_absolute_loadings(spark, small_tables):
    reference = DenseLsi.of_tables(small_tables)
    terms = sorted(queries.lsi_topic_terms(spark, small_tables).collect())
    assert [term[:2] for term in terms] == list(
        itertools.product(range(1, 11), repeat=2)
    )
    for topic_no, rank, token, loading in terms:
        abs_loadings = np.abs(reference.loadings[:, topic_no - 1])
        assert abs(loading) == pytest.approx(
            abs_loadings[reference.tokens.index(token)], abs=1e-3
        )
        assert abs(loading) == pytest.approx(np.sort(abs_loadings)[-rank], abs=1e-3)


def test_topic_strengths_and_review_vectors_are_saved(spark, odd_tables, tmp_path):
    reference = DenseLsi.of_tables(odd_tables)
    strengths = sorted(
        queries.lsi_topic_strengths(spark, odd_tables, str(tmp_path)).collect()
    )
    rows = sorted(
        queries.lsi_review_vectors(spark, odd_tables, str(tmp_path)).collect()
    )
    vectors = np.array([row.vector for row in rows])
    assert [row.singular_value for row in strengths] == pytest.approx(reference.values)
    assert np.allclose(vectors @ vectors.T, reference.vectors @ reference.vectors.T)
    expected_tables = ["lsi_loadings", "lsi_review_vectors", "lsi_strengths"]
    assert Warehouse(spark, str(tmp_path)).names() == expected_tables


def test_keyword_search_returns_most_similar_reviews(spark, small_tables):
    matches_df = queries.keyword_similar_reviews(
        spark, small_tables, ["Parking", "garage", "?"]
    )
    reference = DenseLsi.of_tables(small_tables)
    assert_top_match_scores(
        matches_df.collect(), reference.cosines(["parking", "garage"])
    )


@pytest.fixture(scope="module")
def index(spark, small_tables, tmp_path_factory) -> ReviewIndex:
    index_dir = str(tmp_path_factory.mktemp("stored") / "index")
    main(["index-reviews", "--data", small_tables, "--index", index_dir])
    return ReviewIndex(spark, index_dir)


def test_index_search_does_not_require_source_reviews(
    spark, small_tables, index, tmp_path
):
    shutil.copy(f"{small_tables}/labelled_reviews.parquet", tmp_path)
    path_args = [
        "--data",
        str(tmp_path),
        "--index",
        index.folder,
        "--output",
        str(tmp_path),
    ]
    main(["search-index", *path_args, "--keywords", "parking", "desk", "unheard-of"])
    matches = Warehouse(spark, str(tmp_path)).read("matches").collect()

    reference = DenseLsi.of_tables(small_tables)
    texts = {
        review_id: tokens
        for review_id, _, tokens in run_sql_definition(small_tables, "review_tokens")
    }
    expected_by_search = {
        ("medical_history", None): reference.similarities(
            small_tables, "medical_history"
        )
    }
    for keyword in ("parking", "desk"):
        example_id = min(
            review_id for review_id, tokens in texts.items() if keyword in tokens
        )
        expected_by_search[keyword, example_id] = reference.cosines(texts[example_id])
    assert {
        (row.search_name, row.example_id) for row in matches
    } == expected_by_search.keys()
    for (name, _), similarities in expected_by_search.items():
        assert_top_match_scores(
            [row for row in matches if row.search_name == name], similarities
        )


def test_search_phrases_use_review_tokenization(small_tables, index):
    expected_scores = DenseLsi.of_tables(small_tables).cosines(["front", "desk"])
    assert max(expected_scores.values()) > 0.3
    assert_top_match_scores(
        index.search_words(["The Front desk!"]).collect(), expected_scores
    )
    with pytest.raises(ValueError, match="None of the keywords"):
        index.search_words(["the unheard-of"])


def test_index_build_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(ValueError, match="other than a review index"):
        ReviewIndex.build(
            create_local_dataframe(spark, [], DOCUMENT_SCHEMA), str(tmp_path)
        )


def test_similarity_job_exports_matches_in_rank_order(spark, medium_tables, tmp_path):
    texts = dict(run_sql_definition(medium_tables, "review_candidates"))
    reference = DenseLsi.of_tables(medium_tables, set(texts))
    matches = queries.similar_reviews_job(spark, medium_tables, str(tmp_path)).collect()
    assert_top_match_scores(
        matches, reference.similarities(medium_tables, "medical_history")
    )

    def read_exported_csv(name):
        [path] = (tmp_path / f"{name}.csv").glob("part-*")
        with open(path, newline="", encoding="utf-8") as file:
            return list(csv.DictReader(file))

    ranked_ids = [
        row.review_id for row in sorted(matches, key=lambda row: row.match_rank)
    ]
    expected = [
        (str(key), texts[key].encode("ascii", "ignore").decode()) for key in ranked_ids
    ]
    actual = [
        (row["review_id"], row["comment_text"])
        for row in read_exported_csv("similar_reviews")
    ]
    assert actual == expected
    assert len(read_exported_csv("topic_terms")) == 100


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_reviews_job,
        queries.similar_reviews_per_topic,
        queries.lsi_topic_strengths,
        queries.lda_similar_reviews,
        queries.stored_index_search,
        queries.approx_frequent_tokens,
        queries.review_vocabulary,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize("common", [1000, 10])
def test_lda_recovers_synthetic_topics(spark, common):
    rng = np.random.default_rng(5)
    texts = [
        (n, [f"{n % 3}-{token_id}" for token_id in rng.integers(0, 8, 20)])
        for n in range(300)
    ]
    model = lda.fit_lda(
        create_local_dataframe(spark, texts[:240], DOCUMENT_SCHEMA),
        6,
        common_tokens=common,
    )
    examples_df = create_local_dataframe(
        spark, [(n % 3, text) for n, text in texts[:240]], DOCUMENT_SCHEMA
    )
    topic_vectors = [
        row.vector
        for row in sorted(model.project_queries(examples_df, "review_id").collect())
    ]
    holdout_rows = model.project(
        create_local_dataframe(spark, texts[240:], DOCUMENT_SCHEMA)
    ).collect()
    assert len(holdout_rows) == 60
    for review_id, mixture in holdout_rows:
        assert sum(mixture) == pytest.approx(1, abs=1e-4)
        assert np.argmax(np.array(topic_vectors) @ mixture) == review_id % 3


def test_lda_keeps_one_row_per_token_for_large_vocabulary(spark):
    def make_unique_tokens(review_id: int) -> list[str]:
        return [f"{review_id:03d}-{token_id}" for token_id in range(30)]

    texts = [
        (n, [f"theme{n % 3}"] * 60 + make_unique_tokens(n) * 2) for n in range(300)
    ]
    documents_df = create_local_dataframe(spark, texts, DOCUMENT_SCHEMA)
    join_model = lda.fit_lda(documents_df, 12)
    broadcast_model = lda.fit_lda(documents_df, 12, common_tokens=9003)
    assert (len(join_model.topics.common), broadcast_model.rare) == (8192, None)
    assert [sum(row.shares) for row in join_model.rare.collect()] == pytest.approx(
        [2] * (9003 - 8192)
    )

    queries_df = create_local_dataframe(
        spark, [(n, make_unique_tokens(n)) for n in range(260, 300)], DOCUMENT_SCHEMA
    )
    join_vectors, broadcast_vectors = (
        np.array([row.vector for row in sorted(model.project(queries_df).collect())])
        for model in (join_model, broadcast_model)
    )
    assert join_vectors == pytest.approx(broadcast_vectors, abs=1e-3)
    assert len(set(join_vectors[20:].argmax(axis=1))) >= 3


def test_lda_matches_are_relevant_to_topic(spark, medium_tables):
    texts = dict(run_sql_definition(medium_tables, "review_candidates"))
    relevant_ids = {
        review_id for review_id, text in texts.items() if "history" in text.lower()
    }
    matched_ids = {
        row.review_id
        for row in queries.lda_similar_reviews(spark, medium_tables).collect()
    }
    assert len(matched_ids) == 200
    assert len(matched_ids & relevant_ids) / 200 > 3 * len(relevant_ids) / len(texts)


def test_vocabulary_ids_are_assigned_by_descending_frequency(any_spark, odd_tables):
    repeated_tokens = [
        row[:2]
        for row in run_sql_definition(odd_tables, "token_frequency")
        if row[1] > 1
    ]
    sorted_tokens = sorted(repeated_tokens, key=lambda row: (-row[1], row[0]))
    vocabulary = sorted(
        collect_sorted_rows(queries.review_vocabulary(any_spark, odd_tables)),
        key=lambda r: r[2],
    )
    assert vocabulary == [
        (*row, token_id) for token_id, row in enumerate(sorted_tokens)
    ]


def test_approx_frequent_tokens_are_within_error_bound(spark, medium_tables):
    exact_counts = {
        token: freq
        for token, freq, _ in run_sql_definition(medium_tables, "token_frequency")
    }
    total = sum(exact_counts.values())
    frequent_tokens = {
        token for token, freq in exact_counts.items() if freq >= 0.002 * total
    }
    rows = queries.approx_frequent_tokens(spark, medium_tables).collect()
    assert {row.token for row in rows} >= frequent_tokens
    for token, total_tokens, estimate in rows:
        assert total_tokens == total
        assert (
            exact_counts[token] >= 0.001 * total >= abs(estimate - exact_counts[token])
        )

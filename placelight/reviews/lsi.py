"""Latent semantic indexing (LSI): a truncated SVD of the raw token count matrix.

The singular vectors are computed by subspace iteration with Rayleigh-Ritz steps (Halko, Martinsson
and Tropp, "Finding structure with randomness", 2011). Each iteration scans the corpus, so the
solver warm-starts from the exact solution for the leading (most frequent) tokens, which account
for nearly all the energy. When a norm bound proves that the remaining tokens (the tail) cannot
form a topic of their own, the same bound also limits the residual, and one scan is often enough.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.functions.vectors import vector_sum
from placelight.operators.bounded import create_local_dataframe
from placelight.operators.key_filter import KeyFilter
from placelight.operators.ranking import top_k
from placelight.reviews import tokens
from placelight.reviews.count_matrix import (
    MAX_COMMON_TOKENS,
    CountMatrix,
    TokenVectors,
    split_vocabulary,
)
from placelight.sources.scratch import materialize
from placelight.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_TOPICS = 50

# Squared singular values below this fraction of the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-12
# Smaller loadings are noise too, and would give reviews outside all topics a random direction.
_LOADING_NOISE_THRESHOLD = 1e-11
_MIN_OVERSAMPLES = 16
# A single scan omits the contribution of tail tokens to each other's loadings, which is at most the
# tail's share of a topic's squared singular value. This skews the direction of reviews that contain
# only tail tokens, however small the residual.
_MAX_TAIL_SHARE = 1 / 32
# Rounding token vectors to single precision can cause a residual of up to half this value.
_SINGLE_PRECISION_TOLERANCE = 2.0**-10


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge to the requested tolerance."""


@dataclass(frozen=True)
class LsiSolver:
    """Solver settings. They control how the SVD is computed, not the solution it converges to.

    Attributes:
        leading_tokens: Number of most frequent tokens used to compute the initial basis.
        common_tokens: Maximum number of tokens whose vectors are broadcast.
        tolerance: Stop once no topic's residual exceeds this fraction of its squared singular
            value. Below 1/1024, low-weight token vectors are transferred in double precision
            instead of single.
        max_scans: Maximum number of iterations before `ConvergenceError` is raised.
    """

    leading_tokens: int = 1024
    common_tokens: int = MAX_COMMON_TOKENS
    tolerance: float = 1e-3
    max_scans: int = 200

    @property
    def precision(self) -> type[np.floating]:
        """The dtype used to transfer low-weight token vectors."""
        return (
            np.float32 if self.tolerance >= _SINGLE_PRECISION_TOLERANCE else np.float64
        )


@dataclass(frozen=True)
class LsiModel:
    """A fitted LSI model, with topics in descending order of singular value.

    Attributes:
        loadings: Token loadings, with one unit-norm column per topic.
        singular_values: The singular value of each topic.
        energy_shares: The fraction of the total squared counts explained by each topic.
        counts: The count matrix the model was fitted on, if retained.
    """

    spark: SparkSession
    loadings: TokenVectors
    singular_values: np.ndarray
    energy_shares: np.ndarray
    counts: CountMatrix | None = None

    def strengths(self) -> DataFrame:
        """Return one row per topic with its ``singular_value`` and ``energy_share``."""
        rows = zip(self.singular_values, self.energy_shares, strict=True)
        numbered_rows = [(topic_no, *row) for topic_no, row in enumerate(rows, 1)]
        schema = "topic_no int, singular_value double, energy_share double"
        return create_local_dataframe(self.spark, numbered_rows, schema)

    def top_terms(self, n_topics: int = 10, n_terms: int = 10) -> DataFrame:
        """Return the top tokens by absolute ``loading`` for each of the first ``n_topics``."""
        topic_loadings = F.posexplode(F.slice("vector", 1, n_topics)).alias(
            "place", "loading"
        )
        loadings = self.loadings.to_frame(self.spark).select("token", topic_loadings)
        order_by = [F.abs("loading").desc(), "token"]
        ranked = top_k(loadings, order_by, n_terms, "term_rank", by=["place"])
        topic_no = (F.col("place") + 1).alias("topic_no")
        return ranked.select(topic_no, "term_rank", "token", "loading")

    def project(self, documents: DataFrame) -> DataFrame:
        """Compute the topic ``vector`` and ``count_norm`` of seen or unseen tokenized reviews."""
        matrix = self.counts
        if matrix is None or matrix.source is not documents:
            matrix = CountMatrix(documents, self.loadings.tokens, self.loadings.table)
        return matrix.times(self.loadings)

    def project_queries(self, words: DataFrame, key: str) -> DataFrame:
        """Compute each query's topic ``vector`` from rows of ``key``, ``token`` and count ``n``."""
        vector = vector_sum("vector", self.loadings.width, "n").alias("vector")
        loadings = self.loadings.to_frame(self.spark)
        if self.loadings.table is not None:
            # Prefilter the loadings: the join shuffles them, and queries use few of the tokens.
            words = materialize(words, "query_words")
            loadings = KeyFilter(words.select("token")).keep(loadings)
        return words.join(loadings, "token", "left").groupBy(key).agg(vector)

    def save(self, folder: str) -> None:
        """Save the model as two tables, overwriting any existing model in the folder."""
        warehouse = Warehouse(self.spark, folder)
        warehouse.publish("lsi_loadings", self.loadings.to_frame(self.spark))
        warehouse.publish("lsi_strengths", self.strengths().coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LsiModel":
        """Load a model written by `save`."""
        warehouse = Warehouse(spark, folder)
        _, values, shares = (
            warehouse.read("lsi_strengths").toArrow().sort_by("topic_no")
        )
        loadings = TokenVectors.from_frame(warehouse.read("lsi_loadings"), len(values))
        return cls(spark, loadings, values.to_numpy(), shares.to_numpy())


def fit_lsi(
    documents: DataFrame,
    n_topics: int = DEFAULT_TOPICS,
    solver: LsiSolver = LsiSolver(),
    *,
    keep_counts: bool = False,
) -> LsiModel:
    """Fit ``n_topics`` topics over the full vocabulary, capped at the rank of the count matrix.

    ``documents`` must have ``review_id`` and ``tokens``. It is scanned several times, so
    materialize it first. With ``keep_counts`` the model retains the intermediate tables, so that
    projecting the same DataFrame does not partition its reviews into blocks again.
    """
    common, rare = split_vocabulary(tokens.vocabulary(documents), solver.common_tokens)
    matrix = CountMatrix(documents, common, rare)
    gram, energy = matrix.leading_gram(min(solver.leading_tokens, len(common)))
    eigvals, eigvecs = _compute_eigenpairs(gram)
    if rare is None and len(gram) == len(common):
        basis = TokenVectors(common, eigvecs, None)
    elif (gap := _compute_spectral_gap(eigvals, n_topics)) and (
        tail_bound := matrix.tail_bound(len(gram))
    ) < gap:
        initial_basis = _init_leading_basis(eigvecs, common, rare, n_topics)
        eigvals, basis = _extend_basis(
            matrix, initial_basis, tail_bound, n_topics, solver
        )
    else:
        initial_basis = _init_randomized_basis(eigvecs, common, rare, n_topics)
        eigvals, basis = _run_subspace_iteration(
            matrix, initial_basis, n_topics, solver
        )

    eigvals = eigvals[:n_topics]
    # A topic's sign is arbitrary; make its dominant loadings positive for reproducible results.
    signs = np.where((basis.common**3).sum(axis=0) < 0, -1.0, 1.0)
    loadings = basis.times(np.diag(signs)[:, : len(eigvals)])
    loadings.common[
        np.linalg.norm(loadings.common, axis=1) < _LOADING_NOISE_THRESHOLD
    ] = 0
    counts = matrix if keep_counts else None
    return LsiModel(
        documents.sparkSession, loadings, np.sqrt(eigvals), eigvals / energy, counts
    )


def _compute_eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their eigenvectors as columns."""
    eigvals, eigvecs = np.linalg.eigh(symmetric_matrix)
    indices = np.flatnonzero(eigvals > _NOISE_THRESHOLD * eigvals.max(initial=0))[::-1]
    return eigvals[indices], eigvecs[:, indices]


def _get_oversample_count(n_topics: int) -> int:
    return max(n_topics // 2, _MIN_OVERSAMPLES)


def _compute_spectral_gap(eigvals: np.ndarray, n_topics: int) -> float:
    """Return the gap between the last requested eigenvalue and the first past the oversamples.

    By Weyl's inequality, the tail increases no squared singular value by more than its own largest.
    If that is less than the gap, no direction outside the leading-token basis can become a topic.
    """
    n_components = n_topics + _get_oversample_count(n_topics)
    padded = np.pad(eigvals, (0, n_components + 1))
    return padded[n_topics - 1] - padded[n_components]


def _init_leading_basis(
    leading_eigvecs: np.ndarray, common: pa.Array, rare: DataFrame | None, n_topics: int
) -> TokenVectors:
    """Build an orthonormal basis from the leading-token eigenvectors, zero-padded for the tail."""
    components = leading_eigvecs[:, : n_topics + _get_oversample_count(n_topics)]
    vectors = np.pad(components, [(0, len(common) - len(components)), (0, 0)])
    zeros = F.array_repeat(F.lit(0.0), components.shape[1])
    if rare is not None:
        rare = rare.select("token", zeros.alias("vector"))
    return TokenVectors(common, vectors, rare, formula=zeros)


def _extend_basis(
    matrix: CountMatrix,
    initial_basis: TokenVectors,
    tail_bound: float,
    n_topics: int,
    solver: LsiSolver,
) -> tuple[np.ndarray, TokenVectors]:
    """Extend a basis from `_init_leading_basis` to all tokens in one scan.

    Falls back to subspace iteration if the result may not be accurate enough.

    With H and T the counts of the leading and tail tokens, A A^T = H H^T + T T^T. The review
    vectors of the initial basis are exact for H H^T, so any residual comes from T T^T, whose norm
    is at most ``tail_bound``. For a topic with singular value sigma whose tail loadings have norm
    t, the residual relative to sigma^2 is therefore at most t * sqrt(tail_bound) / sigma.
    """
    image, projected_gram = matrix.gram_times(initial_basis, solver.precision)
    eigvals, rotation = _compute_eigenpairs(projected_gram)
    # After this scaling, the image equals A^T times orthonormal review vectors.
    image = image.times(rotation / np.sqrt(eigvals))
    eigvals, rotation = _compute_eigenpairs(image.gram())
    basis = image.times(rotation / np.sqrt(eigvals))

    tail_mass = np.maximum(
        1 - (basis.common[: solver.leading_tokens] ** 2).sum(axis=0), 0
    )
    cutoff = eigvals[:n_topics][-1]
    max_residual = np.sqrt(tail_mass * tail_bound / eigvals)[
        eigvals + tail_bound >= cutoff
    ].max()
    logger.info("Scan 1 of the corpus leaves a residual of at most %.1e", max_residual)
    if max_residual <= solver.tolerance and tail_bound <= _MAX_TAIL_SHARE * cutoff:
        return eigvals, basis
    return _run_subspace_iteration(matrix, basis, n_topics, solver, first_scan=2)


def _init_randomized_basis(
    leading_eigvecs: np.ndarray, common: pa.Array, rare: DataFrame | None, n_topics: int
) -> TokenVectors:
    """Build an orthonormal basis from the leading-token eigenvectors plus random vectors.

    Oversampling speeds up convergence. The random vectors cover all tokens, so they also capture
    topics made up entirely of less frequent tokens, such as those of one very long review.
    """
    n_oversamples = _get_oversample_count(n_topics)
    components = leading_eigvecs[:, : n_topics + n_oversamples]
    n_components = components.shape[1]
    width = n_topics + 2 * n_oversamples
    vectors = np.random.default_rng(0).uniform(-1, 1, (len(common), width))
    vectors[:, :n_components] = np.pad(
        components, [(0, len(common) - len(components)), (0, 0)]
    )
    random_vector = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i < n_components, 0.0).otherwise(
            F.xxhash64("token", i) / 2.0**63
        ),
    )
    if rare is not None:
        rare = rare.select("token", random_vector.alias("vector"))
    initial_basis = TokenVectors(common, vectors, rare, formula=random_vector)
    eigvals, eigvecs = _compute_eigenpairs(initial_basis.gram())
    return initial_basis.times(eigvecs / np.sqrt(eigvals))


def _run_subspace_iteration(
    matrix: CountMatrix,
    basis: TokenVectors,
    n_topics: int,
    solver: LsiSolver,
    first_scan: int = 1,
) -> tuple[np.ndarray, TokenVectors]:
    """Refine an orthonormal basis and return the squared singular values and singular vectors."""
    for scan in range(first_scan, solver.max_scans + 1):
        image, projected_gram = matrix.gram_times(basis, solver.precision)
        eigvals, rotation = _compute_eigenpairs(projected_gram)
        # After this scaling, an exact singular vector has unit norm; any excess is its residual.
        refined = image.times(rotation / eigvals)
        gram = refined.gram()
        basis = refined.times(np.linalg.inv(np.linalg.cholesky(gram)).T)

        residuals = np.sqrt(np.maximum(gram.diagonal() - 1, 0))
        is_candidate = eigvals * (1 + residuals) >= eigvals[:n_topics][-1]
        max_residual = residuals[is_candidate].max()
        logger.info(
            "Scan %d of the corpus leaves a residual of %.1e", scan, max_residual
        )
        # Topics captured by the random vectors only appear from the second scan onward.
        if scan > 1 and max_residual <= solver.tolerance:
            return eigvals, basis
    raise ConvergenceError(
        f"The latent topics have not converged in {solver.max_scans} scans"
    )

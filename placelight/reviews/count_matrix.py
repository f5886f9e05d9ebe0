"""The document-term count matrix of a review corpus and its products with dense token vectors.

Token frequencies are highly skewed, so common and rare tokens are handled differently. Common
tokens would be hot join keys, but there are few of them, so their vectors are broadcast and
applied map-side. Rare tokens are unbounded in number but are never hot keys, so their vectors stay
in a DataFrame and are joined to reviews through `token_blocks`: no vector is shuffled per review
or per occurrence. A small vocabulary has no rare tokens and skips the block join entirely.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.functions.vectors import (
    flatten_lists,
    from_matrix,
    to_matrix,
    vector_sum,
)
from placelight.operators.array_sums import sum_arrays
from placelight.operators.ranking import top_k
from placelight.reviews.token_blocks import (
    TokenBlocks,
    exclude_common_tokens,
    read_blocks,
)
from placelight.reviews.tokens import explode_tokens
from placelight.sources.scratch import ScratchFolder, materialize

# At 100 dimensions per token, this many vectors take 26 MB.
MAX_COMMON_TOKENS = 1 << 15
# Maximum token vectors per output batch, regardless of review length.
_ROWS_PER_BATCH = 4096
# The most frequent tokens carry nearly all the weight, so their sums are never downcast.
_FULL_PRECISION_TOKENS = 1024


def split_vocabulary(
    vocabulary: DataFrame, max_common: int
) -> tuple[pa.Array, DataFrame | None]:
    """Return the common tokens by descending frequency and a DataFrame of rare tokens, if any."""
    vocabulary = materialize(vocabulary, "vocabulary")
    common = vocabulary.limit(max_common + 1).toArrow()
    rare_df = None
    if common.num_rows > max_common:
        common = top_k(
            vocabulary, [F.desc("freq"), "token"], max_common, "place"
        ).toArrow()
        rare_df = exclude_common_tokens(vocabulary.select("token"), common["token"])
    common = common.sort_by([("freq", "descending"), ("token", "ascending")])
    return common["token"].combine_chunks(), rare_df


@dataclass(frozen=True)
class TokenVectors:
    """A dense matrix with one row per vocabulary token.

    Attributes:
        tokens: The common tokens.
        common: The vectors of the common tokens.
        table: The ``token`` and ``vector`` of each rare token, or None if there are none.
        factor: A matrix applied lazily to the rare vectors. Multiplications are accumulated here
            because each one in a query plan would need its own Python worker in every task.
        formula: An optional expression that derives the table's ``vector`` from ``token``. When
            set, vectors are computed where they are needed and only the tokens are shuffled.
    """

    tokens: pa.Array
    common: np.ndarray
    table: DataFrame | None
    factor: np.ndarray | None = None
    formula: Column | None = None

    @property
    def width(self) -> int:
        """The number of columns."""
        return self.common.shape[1]

    @property
    def rare(self) -> DataFrame | None:
        """Each rare ``token`` and its ``vector`` with ``factor`` applied; None if there are none."""
        factor = self.factor

        def apply_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                product = to_matrix(batch["vector"], len(factor)) @ factor
                yield pa.record_batch(
                    {"token": batch["token"], "vector": from_matrix(product)}
                )

        if self.table is None or factor is None:
            return self.table
        return self.table.mapInArrow(apply_factor, "token string, vector array<double>")

    def times(self, factor: np.ndarray) -> "TokenVectors":
        """Right-multiply this matrix by the small matrix ``factor``."""
        combined = factor if self.factor is None else self.factor @ factor
        return TokenVectors(
            self.tokens, self.common @ factor, self.table, combined, self.formula
        )

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix (the dot products of all column pairs)."""
        gram = self.common.T @ self.common
        factor = np.eye(self.width) if self.factor is None else self.factor

        def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            vectors = to_matrix(batch["vector"], len(factor)) @ factor
            return [vectors.T @ vectors]

        if self.table is not None:
            gram += sum_arrays(self.table, aggregate_batch, [gram.shape])[0]
        return gram

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return all rows as a DataFrame of ``token``, ``vector`` and ``is_common``."""
        arrow_table = pa.table(
            {"token": self.tokens, "vector": from_matrix(self.common)}
        )
        common_df = spark.createDataFrame(arrow_table).withColumn(
            "is_common", F.lit(True)
        )
        if self.rare is None:
            return common_df
        return common_df.union(self.rare.withColumn("is_common", F.lit(False)))

    @classmethod
    def from_frame(cls, df: DataFrame, width: int) -> "TokenVectors":
        """Build token vectors from a DataFrame produced by `to_frame`."""
        common = df.filter("is_common").toArrow().sort_by("token")
        rare_df = df.filter("NOT is_common").select("token", "vector")
        vectors = to_matrix(common["vector"], width)
        return cls(
            common["token"].combine_chunks(),
            vectors,
            None if rare_df.isEmpty() else rare_df,
        )


class CountMatrix:
    """The document-term matrix A, where A[i, j] is the count of token j in review i.

    Args:
        documents: Rows of ``review_id`` and ``tokens``, scanned by every matrix product.
        common_tokens: The common tokens of the vocabulary.
        rare_df: One ``token`` row per rare token. Tokens in neither set are ignored.

    Attributes:
        source: The original ``documents`` DataFrame.
    """

    def __init__(
        self, documents: DataFrame, common_tokens: pa.Array, rare_df: DataFrame | None
    ):
        self.source = documents
        documents = documents.select("review_id", "tokens")
        # Each task emits partial sums for the common tokens regardless of its input size, so the
        # partition count is based on the number of cores rather than the corpus size.
        n_cores = documents.sparkSession.sparkContext.defaultParallelism
        self._documents = documents.coalesce(n_cores)
        self._common = common_tokens
        self._blocks = None
        if rare_df is not None:
            self._blocks = TokenBlocks(
                documents, "review_id", common_tokens, rare_df, max_tasks=n_cores
            )

    def leading_gram(self, size: int) -> tuple[np.ndarray, float]:
        """Return A^T A for the top ``size`` tokens and the squared Frobenius norm of all of A."""
        tokens = self._common

        def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            counts = _Counts.of(batch["tokens"], tokens)
            leading = counts.first_columns(size)
            return [leading.T @ leading, counts.row_squares().sum()]

        gram, squared_norm = sum_arrays(
            self._documents.select("tokens"), aggregate_batch, [(size, size), ()]
        )
        if self._blocks is not None:
            squared_norm += self._blocks.rare_counts.agg(F.sum(F.pow("n", 2))).first()[
                0
            ]
        return gram, float(squared_norm)

    def tail_bound(self, size: int) -> float:
        """Return an upper bound on the squared singular values of A without its top ``size`` tokens.

        The bound is the maximum row sum of A^T A over the remaining tokens, which needs only one
        value per token.
        """
        top_tokens = self._common[:size].to_pylist()
        tail = F.filter("tokens", lambda token: ~token.isin(top_tokens)).alias("tokens")
        exploded_df = explode_tokens(
            self._documents.select(tail).withColumn("n", F.size("tokens")), "n"
        )
        row_sums_df = exploded_df.groupBy("token").agg(F.sum("n").alias("total"))
        return float(row_sums_df.agg(F.max("total")).first()[0] or 0)

    def times(self, basis: TokenVectors) -> DataFrame:
        """Multiply A by ``basis``, returning each review's ``vector`` and ``count_norm``.

        ``count_norm`` is the L2 norm of the review's row in A.
        """
        df = (
            self._documents
            if self._blocks is None
            else self._blocks.with_rows(basis.rare)
        )
        broadcast_basis = df.sparkSession.sparkContext.broadcast(
            (basis.tokens, basis.common)
        )
        schema = "review_id long, count_norm double, vector array<double>"
        return df.mapInArrow(
            lambda batches: _project_batches(batches, *broadcast_basis.value), schema
        )

    def gram_times(
        self, basis: TokenVectors, precision: type[np.floating] = np.float64
    ) -> tuple[TokenVectors, np.ndarray]:
        """Compute A^T A V and the small matrix V^T A^T A V for V = ``basis``, without forming A^T A.

        All arithmetic is in double precision. If there are rare tokens, the rows of A^T A V are
        shuffled and stored in ``precision``, except for those of the most frequent tokens.
        """
        spark = self._documents.sparkSession
        factor = basis.factor
        width = basis.width
        rare_df = None
        broadcast_basis = spark.sparkContext.broadcast((basis.tokens, basis.common))

        def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            (counts,), projected = _project_batch(batch, [broadcast_basis.value])
            return [counts.transposed().times(projected), projected.T @ projected]

        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _compute_partial_gram_rows(
                batches, *broadcast_basis.value, factor, precision
            )

        if self._blocks is None:
            shapes = [basis.common.shape, (width, width)]
            common_vectors, projected_gram = sum_arrays(
                self._documents, aggregate_batch, shapes
            )
        else:
            element_type = {np.float32: "float", np.float64: "double"}[precision]
            schema = f"place long, token string, heavy array<double>, vector array<{element_type}>"
            df = self._with_vectors(basis).mapInArrow(aggregate_blocks, schema)
            # Rows are already aggregated per task, so avoid buffering them in Spark's partial aggregation.
            df = df.repartition("place", "token").sortWithinPartitions("place", "token")
            df = df.mapInArrow(
                lambda batches: _sum_sorted_rows(batches, width, precision), schema
            )
            totals_df = ScratchFolder(spark, "rare_vectors").store(df)
            rare_df = totals_df.filter("place < 0").select("token", "vector")
            indexed_rows = totals_df.filter("place >= 0").toArrow()
            sums = np.zeros((width + len(basis.tokens), width))
            sums[indexed_rows["place"].to_numpy()] = _decode_sums(indexed_rows, width)
            projected_gram, common_vectors = np.split(sums, [width])
        broadcast_basis.destroy()
        return TokenVectors(basis.tokens, common_vectors, rare_df), projected_gram

    def _with_vectors(self, basis: TokenVectors) -> DataFrame:
        if basis.formula is None:
            return self._blocks.with_rows(basis.table)
        vector = F.when(F.col("token").isNotNull(), basis.formula)
        return self._blocks.with_rows(basis.table.select("token")).withColumn(
            "vector", vector
        )


class _Counts(NamedTuple):
    """The sparse count matrix of one batch, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, documents: pa.Array, tokens: pa.Array) -> "_Counts":
        rows, flat_tokens = flatten_lists(documents)
        columns = pc.index_in(flat_tokens, tokens).fill_null(-1).to_numpy()
        flat_indices, values = np.unique(
            (rows * len(tokens) + columns)[columns >= 0], return_counts=True
        )
        shape = (len(documents), len(tokens))
        return cls(*np.divmod(flat_indices, len(tokens)), values.astype(float), shape)

    def transposed(self) -> "_Counts":
        return _Counts(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((dense.shape[1], self.shape[0]))
        for i, column in enumerate(np.ascontiguousarray(dense.T)):
            product[i] = self._row_sums(self.values * column[self.columns])
        return product.T

    def row_squares(self) -> np.ndarray:
        return self._row_sums(self.values**2)

    def first_columns(self, count: int) -> np.ndarray:
        dense = np.zeros((self.shape[0], count))
        mask = self.columns < count
        dense[self.rows[mask], self.columns[mask]] = self.values[mask]
        return dense

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.shape[0])


# A subset of the vocabulary as (tokens, vectors), with one vector per token.
_VocabularyPart = tuple[pa.Array, np.ndarray]


def _build_rare_part(
    rows: pa.Table | None, width: int, factor: np.ndarray | None = None
) -> _VocabularyPart:
    if rows is None:
        return pa.array([], pa.string()), np.zeros((0, width))
    vectors = to_matrix(rows["vector"], width if factor is None else len(factor))
    return rows["token"].combine_chunks(), (
        vectors if factor is None else vectors @ factor
    )


def _project_batch(
    batch: pa.RecordBatch, parts: list[_VocabularyPart]
) -> tuple[list[_Counts], np.ndarray]:
    """Return a batch's counts per vocabulary part and its projection summed over all parts."""
    counts = [_Counts.of(batch["tokens"], tokens) for tokens, _ in parts]
    return counts, sum(
        matrix.times(vectors)
        for matrix, (_, vectors) in zip(counts, parts, strict=True)
    )


def _project_batches(
    batches: Iterator[pa.RecordBatch], tokens: pa.Array, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for rare_rows, block in read_blocks(batches, tokens):
        parts = [(tokens, vectors), _build_rare_part(rare_rows, vectors.shape[1])]
        for batch in block:
            counts, projected = _project_batch(batch, parts)
            norms = np.sqrt(sum(matrix.row_squares() for matrix in counts))
            columns = [batch["review_id"], norms, from_matrix(projected)]
            yield pa.record_batch(columns, ["review_id", "count_norm", "vector"])


def _compute_partial_gram_rows(
    batches: Iterator[pa.RecordBatch],
    tokens: pa.Array,
    vectors: np.ndarray,
    factor: np.ndarray | None,
    precision: type[np.floating],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums for both products of `CountMatrix.gram_times`.

    Rare-token rows are keyed by ``token``. The rows of V^T A^T A V, followed by the common-token
    rows, are keyed by the row index in ``place``.
    """

    def to_batches(
        indices: np.ndarray, token_keys: pa.Array, sums: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        output_rows = np.flatnonzero((indices < 0) | sums.any(axis=1))
        for chunk in np.split(
            output_rows, range(_ROWS_PER_BATCH, len(output_rows), _ROWS_PER_BATCH)
        ):
            yield _encode_sums(
                indices[chunk], token_keys.take(chunk), sums[chunk], precision
            )

    width = vectors.shape[1]
    totals = np.zeros((width + len(tokens), width), order="F")
    common_part = tokens, np.asfortranarray(vectors)
    for rare_rows, block in read_blocks(batches, tokens):
        rare_part = _build_rare_part(rare_rows, width, factor)
        rare_totals = np.zeros_like(rare_part[1])
        for batch in block:
            (common_counts, rare_counts), projected = _project_batch(
                batch, [common_part, rare_part]
            )
            totals[:width] += projected.T @ projected
            totals[width:] += common_counts.transposed().times(projected)
            rare_totals += rare_counts.transposed().times(projected)
        yield from to_batches(np.full(len(rare_totals), -1), rare_part[0], rare_totals)
    yield from to_batches(
        np.arange(len(totals)), pa.nulls(len(totals), pa.string()), totals
    )


def _sum_sorted_rows(
    batches: Iterator[pa.RecordBatch], width: int, precision: type[np.floating]
) -> Iterator[pa.RecordBatch]:
    """Sum vectors by ``place`` and ``token``. The input must be sorted by those keys."""
    indices = np.zeros(0, np.int64)
    token_keys = pa.array([], pa.string())
    sums = np.zeros((0, width))
    for batch in filter(len, batches):
        # Carry the last group forward, since it may span a batch boundary.
        indices = np.append(indices[-1:], batch["place"].to_numpy())
        token_keys = pa.concat_arrays(
            [token_keys[-1:], batch["token"].cast(pa.string())]
        )
        key_changes = np.diff(indices) | np.diff(
            token_keys.dictionary_encode().indices.fill_null(-1)
        )
        group_starts = np.append(0, np.flatnonzero(key_changes) + 1)
        sums = np.add.reduceat(
            np.vstack([sums[-1:], _decode_sums(batch, width)]), group_starts
        )
        indices = indices[group_starts]
        token_keys = token_keys.take(group_starts)
        yield _encode_sums(indices[:-1], token_keys[:-1], sums[:-1], precision)
    yield _encode_sums(indices[-1:], token_keys[-1:], sums[-1:], precision)


def _encode_sums(
    indices: np.ndarray,
    token_keys: pa.Array,
    sums: np.ndarray,
    precision: type[np.floating],
) -> pa.RecordBatch:
    """Encode each sum for shuffle and storage as ``heavy`` (float64) or ``vector`` (``precision``)."""

    def build_column(selected: np.ndarray, dtype: type[np.floating]) -> pa.Array:
        vectors = from_matrix(sums[selected].astype(dtype))
        return vectors.take(pa.array(selected.cumsum() - 1, mask=~selected))

    is_full_precision = (indices >= 0) & (
        indices < sums.shape[1] + _FULL_PRECISION_TOKENS
    )
    columns = [
        indices,
        token_keys,
        build_column(is_full_precision, np.float64),
        build_column(~is_full_precision, precision),
    ]
    return pa.record_batch(columns, ["place", "token", "heavy", "vector"])


def _decode_sums(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    return to_matrix(rows["heavy"], width) + to_matrix(rows["vector"], width)

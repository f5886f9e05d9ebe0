"""Co-partition documents with a token table that is too large to broadcast.

A token row, such as a vector, is far larger than a document. Rare tokens are therefore
hash-partitioned into blocks, and each document is shuffled to the block of one of its rare tokens.
A token row is sent once to its own block and replicated once to each other block that uses the
token, however many documents need it there. Common tokens are dictionary-encoded as small integers
before the shuffle and decoded afterwards.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from placelight.functions.vectors import flatten_lists
from placelight.operators.joins import lookup
from placelight.reviews.tokens import explode_tokens
from placelight.sources.scratch import materialize

# Upper bound on the average number of documents, and of token rows, per block.
BLOCK_SIZE = 1 << 14

_BLOCK_COLUMN = "_block"
# Sentinel block ID for documents that are not shuffled.
_UNSHUFFLED_BLOCK_ID = -1
# For each token of an encoded document, its index in the common vocabulary, or -1 if absent.
_CODES_COLUMN = "_codes"


class TokenBlocks:
    """Documents partitioned into blocks.

    Only mixed documents, which contain a token outside the common vocabulary, are shuffled.

    Args:
        documents: Rows of ``key`` and ``tokens``; any other columns are passed through.
        common: The tokens whose rows are available in every task.
        rare: A table with a ``token`` column for all other tokens. Tokens in neither are ignored.
        max_tasks: Maximum number of tasks that read the blocks. The same limit applies separately
            to the unshuffled documents.

    Attributes:
        rare_counts: The occurrence count (``n``) per ``key`` and rare ``token``.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: str,
        common: pa.Array,
        rare: DataFrame,
        max_tasks: int | None = None,
    ):
        code_type = pa.int16() if len(common) <= 1 << 15 else pa.int32()

        def filter_and_encode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _encode_tokens(
                    batch.filter(_has_rare_tokens(batch, common)), common, code_type
                )

        def explode_rare_tokens(df: DataFrame, id_col: str) -> DataFrame:
            return explode_tokens(df, id_col).join(rare, "token", "left_semi")

        self._documents = documents
        self._max_tasks = max_tasks
        codes_field = StructField(_CODES_COLUMN, ArrayType(from_arrow_type(code_type)))
        schema = StructType([*documents.schema, codes_field])
        mixed = materialize(
            documents.mapInArrow(filter_and_encode, schema), "mixed_documents"
        )
        counts = (
            explode_rare_tokens(mixed, key)
            .groupBy("token", key)
            .agg(F.count("*").alias("n"))
        )
        self.rare_counts = materialize(counts, "rare_token_counts")
        n_rows = max(self.rare_counts.count() + rare.count(), mixed.count())
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(n_rows // BLOCK_SIZE + 1, 2 * parallelism)

        # Pick a token independently per document, so long documents do not skew to one block.
        block_id = F.min_by(self._block_of("token"), F.xxhash64("token", key)).alias(
            _BLOCK_COLUMN
        )
        assigned = mixed.join(self.rare_counts.groupBy(key).agg(block_id), key, "left")
        assigned = assigned.withColumn(
            _BLOCK_COLUMN, F.coalesce(_BLOCK_COLUMN, self._block_of(key))
        )
        self._mixed = materialize(assigned, "placed_documents")
        remote_tokens = explode_rare_tokens(self._mixed, _BLOCK_COLUMN).where(
            F.col(_BLOCK_COLUMN) != self._block_of("token")
        )
        replica_blocks = remote_tokens.groupBy("token").agg(
            F.collect_set(_BLOCK_COLUMN).alias("_visited")
        )
        self._visits = materialize(replica_blocks, "token_visits")

    def with_rows(self, token_table: DataFrame) -> DataFrame:
        """Union all documents with a table keyed by rare ``token``, as input for `read_blocks`."""
        lookup_options = {
            "spread_by": ["token"],
            "keys_like": self._visits,
            "few_match": True,
        }
        target_blocks = F.array_append(
            F.coalesce("_visited", F.array()), self._block_of("token")
        )
        token_rows = lookup(token_table, self._visits, ["token"], **lookup_options)
        token_rows = token_rows.withColumn(
            _BLOCK_COLUMN, F.explode(target_blocks)
        ).drop("_visited")
        blocks = (
            self._mixed.unionByName(token_rows, allowMissingColumns=True)
            .repartition(_BLOCK_COLUMN)
            .sortWithinPartitions(_BLOCK_COLUMN, F.isnull("token"))
        )
        unshuffled = self._documents.withColumn(
            _BLOCK_COLUMN, F.lit(_UNSHUFFLED_BLOCK_ID).cast("long")
        )
        if self._max_tasks is not None:
            blocks = blocks.coalesce(self._max_tasks)
            unshuffled = unshuffled.coalesce(self._max_tasks)
        return blocks.unionByName(unshuffled, allowMissingColumns=True)

    def _block_of(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self._n_blocks))


def read_blocks(
    batches: Iterator[pa.RecordBatch], common: pa.Array
) -> Iterator[tuple[pa.Table | None, Iterator[pa.RecordBatch]]]:
    """Yield the rare-token rows (or None) and the document batches of each block in a task.

    Documents that were not partitioned by `TokenBlocks` form a single block.
    """
    for _, group in groupby(_iter_block_segments(batches, common), itemgetter(0)):
        segments = map(itemgetter(1), group)
        token_batches = []
        for segment in segments:
            if "token" not in segment.schema.names or segment["token"].null_count:
                yield (
                    pa.Table.from_batches(token_batches) if token_batches else None
                ), chain([segment], segments)
                break
            token_batches.append(segment)


def _iter_block_segments(
    batches: Iterator[pa.RecordBatch], common: pa.Array
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield contiguous segments of either token rows or documents, each with its block ID."""
    for batch in filter(len, batches):
        if _BLOCK_COLUMN not in batch.schema.names:
            yield _UNSHUFFLED_BLOCK_ID, batch
            continue
        block_ids = batch[_BLOCK_COLUMN].to_numpy()
        is_document = batch["token"].is_null().to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero(np.diff(2 * block_ids + is_document)) + 1
        for start, end in pairwise([0, *boundaries, len(block_ids)]):
            segment = batch.slice(start, end - start)
            if block_ids[start] == _UNSHUFFLED_BLOCK_ID:
                segment = segment.filter(~_has_rare_tokens(segment, common))
            elif is_document[start]:
                segment = _decode_tokens(segment, common)
            if segment.num_rows:
                yield block_ids[start], segment.drop_columns(_CODES_COLUMN)


def _encode_tokens(
    batch: pa.RecordBatch, common: pa.Array, code_type: pa.DataType
) -> pa.RecordBatch:
    """Dictionary-encode the common tokens, leaving only the remaining ones in ``tokens``."""
    row_indices, flat_tokens = flatten_lists(batch["tokens"])
    codes = pc.index_in(flat_tokens, common).fill_null(-1).cast(code_type)
    is_rare = codes.to_numpy() < 0
    encoded = _with_tokens(batch, row_indices[is_rare], flat_tokens.filter(is_rare))
    return encoded.append_column(
        _CODES_COLUMN, _to_list_array(row_indices, codes, batch.num_rows)
    )


def _decode_tokens(batch: pa.RecordBatch, common: pa.Array) -> pa.RecordBatch:
    """Restore the full ``tokens`` column of encoded documents, in the original order."""
    row_indices, codes = flatten_lists(batch[_CODES_COLUMN])
    token_indices = codes.to_numpy().astype(np.intp)
    rare_tokens = batch["tokens"].flatten()
    token_indices[token_indices < 0] = len(common) + np.arange(len(rare_tokens))
    dictionary = pa.concat_arrays([common.cast(rare_tokens.type), rare_tokens])
    return _with_tokens(batch, row_indices, dictionary.take(token_indices))


def _with_tokens(
    batch: pa.RecordBatch, row_indices: np.ndarray, flat_tokens: pa.Array
) -> pa.RecordBatch:
    col_index = batch.schema.get_field_index("tokens")
    return batch.set_column(
        col_index, "tokens", _to_list_array(row_indices, flat_tokens, batch.num_rows)
    )


def _to_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _has_rare_tokens(batch: pa.RecordBatch, common: pa.Array) -> np.ndarray:
    row_indices, flat_tokens = flatten_lists(batch["tokens"])
    is_common = pc.is_in(flat_tokens, common).to_numpy(zero_copy_only=False)
    return np.bincount(row_indices[~is_common], minlength=batch.num_rows) > 0


def exclude_common_tokens(
    df: DataFrame, common: pa.Array | pa.ChunkedArray
) -> DataFrame:
    """Return the rows whose ``token`` is not in the common vocabulary."""
    common_df = df.sparkSession.createDataFrame(pa.table({"token": common}))
    return df.join(F.broadcast(common_df), "token", "left_anti")

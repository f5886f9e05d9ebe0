"""Bloom filtering to prune rows whose key is absent from another table before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.sources.scratch import materialize

# A key sets one bit in each word of its block.
_BITS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(4)
}
# This load gives a false positive rate of 1-2%.
_KEYS_PER_BLOCK = 24
# Caps the bit array at 17 MB.
MAX_BLOCKS = 1 << 19


class KeyFilter:
    """A Bloom filter that can be broadcast when the key set itself is too large.

    There are no false negatives, even for null keys, but false positives are possible, so an exact
    check must follow. Once the keys exceed the capacity of ``max_blocks``, the false positive rate
    rises, which affects only performance.

    Args:
        keys_df: A DataFrame containing only the key columns. It is read twice.
    """

    def __init__(self, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS):
        self._schema = keys_df.schema
        self._n_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        words = (F.bit_or(F.expr(bit)).alias(word) for word, bit in _BITS.items())
        self._blocks = materialize(
            self._hashed(keys_df).groupBy("_block").agg(*words), "key_filter"
        )

    def mark(self, df: DataFrame, output_col: str, *key_cols: Column) -> DataFrame:
        """Add a boolean column indicating whether each row's key passes the filter.

        ``key_cols`` defaults to the columns with the same names as the filter's key columns.
        """
        all_bits_set = " AND ".join(
            f"({word} & {bit}) != 0" for word, bit in _BITS.items()
        )
        return (
            self._hashed(df, *key_cols)
            .join(F.broadcast(self._blocks), "_block", "left")
            .select(
                *df.columns,
                F.expr(f"coalesce({all_bits_set}, false)").alias(output_col),
            )
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter."""
        return self.split(df)[0]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        marked_df = self.mark(df, "_passes")
        return marked_df.filter("_passes").drop("_passes"), marked_df.filter(
            "NOT _passes"
        ).drop("_passes")

    def _hashed(self, df: DataFrame, *key_cols: Column) -> DataFrame:
        key_fields = zip(
            key_cols or map(F.col, self._schema.names), self._schema, strict=True
        )
        # Cast to the filter's schema, since equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *(col.try_cast(field.dataType) for col, field in key_fields)
        )
        block_index = F.shiftrightunsigned("_hash", 6 * len(_BITS)) % self._n_blocks
        return df.withColumn("_hash", key_hash).withColumn("_block", block_index)


def build_duplicate_key_filter(keys_df: DataFrame) -> KeyFilter:
    """Build a Bloom filter of the keys that occur more than once."""
    duplicates_df = (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return KeyFilter(materialize(duplicates_df, "repeated_keys"))

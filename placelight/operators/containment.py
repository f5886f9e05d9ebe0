"""Exact substring containment join that avoids an all-pairs comparison within each join key.

A text can only be a substring of another if all of its fragments (byte n-grams) are too. Each text
is therefore indexed by one rare fragment and compared only with texts containing that fragment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.concurrency import run_in_parallel
from placelight.operators.joins import lookup
from placelight.sources.scratch import materialize

# Fragment lengths as multiples of min_length. Each text is indexed at the longest one that fits.
_FRAGMENT_SCALES = (1, 2, 4, 8)


def containment_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_text: str,
    right_text: str,
    min_length: int,
) -> DataFrame:
    """Return distinct ``(key, left_text, right_text)`` rows where either text contains the other.

    Texts are compared literally; nulls and texts shorter than ``min_length`` never match. Cost
    scales with the total text length and the number of candidate pairs.
    """
    spark = left.sparkSession
    sides = {left_text: left, right_text: right}

    def deduplicate_texts(column: str) -> DataFrame:
        valid_df = sides[column].filter(
            F.col(key).isNotNull() & (F.length(column) >= min_length)
        )
        return materialize(
            valid_df.select(key, F.col(column).alias("text")).distinct(), "texts"
        )

    def find_contained_texts(inner: str) -> DataFrame:
        outer = right_text if inner == left_text else left_text
        pairs = _find_substring_matches(
            texts[inner], texts[outer], key, min_length
        ).toDF(key, inner, outer)
        return materialize(pairs, "contained_texts")

    texts = run_in_parallel(spark, deduplicate_texts, sides)
    matches = run_in_parallel(spark, find_contained_texts, sides)
    proper_substrings = matches[right_text].filter(
        F.col(left_text) != F.col(right_text)
    )
    return matches[left_text].unionByName(proper_substrings)


def _find_substring_matches(
    inner: DataFrame, outer: DataFrame, key: str, min_length: int
) -> DataFrame:
    """Return ``(key, inner text, outer text)`` rows where the outer text contains the inner one."""
    index = _index_by_rarest_fragment(inner, key, min_length)
    lengths = [row.length for row in index.select("length").distinct().collect()]
    # Fragment rows are numerous, so they carry a hash instead of the full text. A hash collision
    # only adds a false-positive candidate, which is filtered out below.
    outer = outer.withColumn("text_id", F.xxhash64(key, "text"))
    with_lengths = outer.withColumn(
        "length", F.explode(F.lit(lengths).cast("array<int>"))
    )
    probes = _explode_fragments(with_lengths, key, F.lit(1)).select(
        "fragment", "text_id"
    )
    candidates = lookup(probes, index, ["fragment"], spread_by=["text_id"], how="inner")
    return (
        candidates.select(key, "inner_text", "text_id")
        .distinct()
        .join(outer, [key, "text_id"])
        .filter(F.col("text").contains(F.col("inner_text")))
        .select(key, "inner_text", "text")
    )


def _index_by_rarest_fragment(texts: DataFrame, key: str, min_length: int) -> DataFrame:
    """Split each text into fixed-length fragments and index it by the least frequent one."""
    lengths = [min_length * scale for scale in _FRAGMENT_SCALES]
    longest = F.greatest(
        *(F.when(F.octet_length("text") >= length, length) for length in lengths)
    )
    fragments = _explode_fragments(
        texts.withColumn("length", longest), key, F.col("length")
    )
    counts = materialize(
        fragments.groupBy("fragment").count().filter("count > 1"), "fragments"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(1)), "fragment")
    index = (
        lookup(fragments, counts, ["fragment"], spread_by=["text"])
        .groupBy(key, "length", F.col("text").alias("inner_text"))
        .agg(F.min_by("fragment", sort_key).alias("fragment"))
    )
    return materialize(index, "filed_texts")


def _explode_fragments(texts: DataFrame, key: str, step: Column) -> DataFrame:
    """Explode texts into hashed ``length``-byte fragments, every ``step`` bytes and at the end.

    In UTF-8, string containment is equivalent to byte containment, and bytes are much cheaper to
    slice.
    """
    last_start = F.octet_length("text") - F.col("length") + 1
    starts = F.explode(F.sequence(F.lit(1), last_start + step - 1, step))
    fragment_bytes = F.substring("bytes", F.least("start", last_start), "length")
    return (
        texts.filter(last_start >= 1)
        .withColumn("bytes", F.col("text").cast("binary"))
        .withColumn("start", starts)
        .withColumn("fragment", F.xxhash64(key, fragment_bytes))
        .drop("bytes", "start")
    )

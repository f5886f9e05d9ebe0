"""Tests for bucket boundaries against exhaustive search, and for batch packing invariants."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from placelight.llm import packing, queries
from placelight.operators.bounded import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, split_on_whitespace, write_documents
from tests.support import assert_same_rows


def count_padded_tokens(histogram, boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@pytest.mark.parametrize("n_buckets", [1, 2, 3, 5])
def test_bucket_boundaries_match_exhaustive_search(n_buckets):
    rng = random.Random(n_buckets)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 30), rng.randint(1, 11)))
        histogram = {length: rng.choice([1, 1, 2, 7, 10**12]) for length in lengths}
        candidates = itertools.combinations(
            lengths[:-1], min(n_buckets, len(lengths)) - 1
        )
        min_cost = min(
            count_padded_tokens(histogram, [*inner, lengths[-1]])
            for inner in candidates
        )
        boundaries = packing.optimal_bucket_boundaries(histogram, n_buckets)
        assert len(boundaries) <= n_buckets
        assert count_padded_tokens(histogram, boundaries) == min_cost


def test_packing_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(1)
    lengths = [
        (doc_id, 7 if doc_id % 3 else rng.randint(1, 70)) for doc_id in range(400)
    ]
    lengths += [
        (400, 32),
        (401, 33),
        (402, 0),
        (403, None),
        (None, 5),
        (400, 32),
        (400, 40),
    ]
    documents = create_local_dataframe(spark, lengths, "doc_id long, n long")
    options = {"max_length": 32, "n_buckets": 4, "token_budget": 100}
    rows = packing.pack_batches(documents, F.col("n"), **options).collect()

    expected_chunks = [
        (doc_id, start, min((length or 0) - start, 32))
        for doc_id, length in lengths
        for start in range(0, length or 1, 32)
    ]
    assert_same_rows(
        [(row.doc_id, row.token_start, row.n_tokens) for row in rows], expected_chunks
    )
    boundaries = packing.optimal_bucket_boundaries(
        Counter(size for *_, size in expected_chunks if size), 4
    )
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    assert {row.doc_id for row in batches.pop(None)} == {402, 403}
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_widths = []
    for batch in batches.values():
        [width] = {row.padded_length for row in batch}
        assert {min(b for b in boundaries if b >= row.n_tokens) for row in batch} == {
            width
        }
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * width <= 100
        partial_batch_widths += [width] * (len(batch) < 100 // width)
    assert len(partial_batch_widths) == len(set(partial_batch_widths))

    repacked_df = packing.pack_batches(documents.repartition(3), F.col("n"), **options)
    assert_same_rows(repacked_df.collect(), rows)


def test_heavily_duplicated_rows_get_distinct_slots(spark):
    assignments = packing.pack_batches(
        spark.range(200_000).selectExpr("7 AS doc_id"), F.lit(64)
    )
    distinct_counts = (
        F.count_distinct(*columns) for columns in (["copy"], ["batch_id", "slot"])
    )
    totals = assignments.agg(
        F.count("*"), *distinct_counts, F.max("copy"), F.max("batch_id")
    ).first()
    assert tuple(totals) == (200_000, 200_000, 200_000, 199_999, 200_000 // 1024)


def test_token_batches_preserve_all_document_tokens(spark):
    rows = [
        (doc_id, list(range(100 * doc_id, 100 * doc_id + doc_id)))
        for doc_id in range(30)
    ]
    rows += [rows[9], (9, [7] * 9), (None, [1, 2]), (40, None)]
    documents = create_local_dataframe(spark, rows, "doc_id long, ids array<int>")
    options = {"max_length": 8, "n_buckets": 3, "token_budget": 20}
    batches = packing.build_token_batches(documents, F.col("ids"), -1, **options)
    chunks = []
    for _, width, sequences in batches.collect():
        assert [sequence.slot for sequence in sequences] == list(range(len(sequences)))
        assert len(sequences) * width <= 20
        for _, doc_id, start, size, tokens in sequences:
            assert tokens[size:] == [-1] * (width - size)
            chunks.append((doc_id, start, tokens[:size]))
    expected = [
        (doc_id, i, ids[i : i + 8])
        for doc_id, ids in rows
        for i in range(0, len(ids or []), 8)
    ]
    assert_same_rows(chunks, expected)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "word " * 50_000]], ids=["empty", "odd"]
)
def test_packing_preserves_document_word_counts(spark, tmp_path, texts):
    totals = Counter()
    data_dir = write_documents(tmp_path, enumerate(texts))
    for row in queries.length_bucket_batches(spark, data_dir).collect():
        totals[row.doc_id] += row.n_tokens
    assert dict(totals) == {
        doc_id: len(split_on_whitespace(text)) for doc_id, text in enumerate(texts)
    }

"""Tests for token allocation against a nested-loop reference, using real vocabularies."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placelight.llm import queries, token_counts
from placelight.operators.bounded import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, write_documents
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def json_vocabulary() -> str:
    """Return the path to the default vocabulary in Hugging Face tokenizers JSON format."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def allocate_by_loop(tokens, sections, rule) -> Counter:
    counts = Counter()
    for start, end in tokens:
        overlaps = {
            n: min(end, high) - max(start, low)
            for n, (low, high) in enumerate(sections)
        }
        overlaps = {n: overlap for n, overlap in overlaps.items() if overlap > 0} or {
            -1: 1
        }
        if rule == "proportional":
            counts.update(
                {n: overlap / sum(overlaps.values()) for n, overlap in overlaps.items()}
            )
        else:
            majority_section = max(overlaps, key=overlaps.get)
            counts[
                {
                    "first": min(overlaps),
                    "last": max(overlaps),
                    "majority": majority_section,
                }[rule]
            ] += 1
    return counts


@pytest.mark.parametrize("rule", token_counts.CROSSING_RULES)
def test_interval_join_matches_nested_loop(rule):
    rng = np.random.default_rng(3)
    for n_sections in [0, 1, 2, 5, 20] * 10:
        boundaries = np.sort(rng.choice(60, 15, replace=False))
        tokens = boundaries[:-1], boundaries[1:]
        sections = np.sort(rng.integers(0, 60, 2 * n_sections)).reshape(-1, 2)
        counts, _, unmatched = token_counts.allocate_tokens(
            tokens, tuple(sections.T), rule
        )
        expected = allocate_by_loop(zip(*tokens, strict=True), sections, rule)
        expected_counts = [expected[section] for section in range(-1, n_sections)]
        assert [unmatched.sum(), *counts] == pytest.approx(expected_counts)


def test_paragraph_counts_match_reference_tokenizer(spark, tmp_path, json_vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "One.\n\n\nTwo 😀é\n <|endoftext|> it's\n",
        " ".join(generate_words(1, 20_000)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    tokenizer = Tokenizer.from_file(json_vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    expected = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        starts = [0, *(i + 1 for i, character in enumerate(text) if character == "\n")]
        lines = list(zip(starts, [*starts[1:], len(text)], strict=True))
        tokens = tokenizer.encode(text, add_special_tokens=False).offsets
        counts = allocate_by_loop(tokens, lines, "majority")
        expected += [
            (doc_id, n, *line, counts[n], len(tokens)) for n, line in enumerate(lines)
        ]

    data_dir = write_documents(tmp_path, rows)
    for vocabulary in (None, json_vocabulary):
        counts_df = queries.paragraph_token_counts(spark, data_dir, vocabulary)
        assert_same_rows(counts_df.drop("name", "n_crossing").collect(), expected)


def test_token_spanning_two_fields_is_split_proportionally(spark):
    schema = "doc_id long, a string, b string, c string"
    records = create_local_dataframe(spark, [(1, "hel", None, "lo world")], schema)
    text, sections = token_counts.concat_fields_with_sections(
        ["a", "b", "c"], separator=""
    )
    counts = token_counts.attribute_tokens(records, text, sections, rule="proportional")
    expected = [("a", 0.6, 1, 2), ("b", 0.0, 0, 2), ("c", 1.4, 1, 2)]
    assert_same_rows(
        counts.drop("doc_id", "section", "start", "end").collect(), expected
    )


def test_counts_all_tokens_despite_gaps_overlaps_and_missing_sections(spark):
    sections = [("a", 3, 10), ("b", 7, 99)]
    rows = [
        (1, "one two three four", sections),
        (2, "one two", None),
        (3, "\n" * 1_100_000, []),
    ]
    schema = "doc_id long, text string, marks array<struct<name: string, start: int, length: int>>"
    documents = create_local_dataframe(spark, rows, schema)
    counts = token_counts.attribute_tokens(documents, F.col("text"), F.col("marks"))
    assert collect_sorted_rows(counts.drop("n_crossing")) == [
        (1, -1, None, 0, 18, 1, 4),
        (1, 0, "a", 3, 13, 2, 4),
        (1, 1, "b", 13, 18, 1, 4),
        (2, -1, None, 0, 7, 2, 2),
        (3, -1, None, 0, 1_100_000, 550_000, 550_000),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        queries.paragraph_token_counts(spark, write_documents(tmp_path, [])).collect()
        == []
    )

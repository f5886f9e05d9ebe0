"""Tests for each stage of the corpus pipeline, using documents with known data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from placelight.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    split_on_whitespace,
    write_documents,
)

CLEAN_TEXTS = {
    doc_id: " ".join(generate_words(doc_id, 60 + doc_id)) for doc_id in range(60)
} | {60: " ".join(generate_words(60, 9000))}
# Fake credential, used only for testing.
TEXT_WITH_SECRET = " ".join([*generate_words(70, 40), "password=made-up-1"])
DUPLICATE_TEXTS = {
    100: CLEAN_TEXTS[1],
    101: CLEAN_TEXTS[2].title(),
    102: CLEAN_TEXTS[3] + " and three more",
}
LOW_QUALITY_TEXTS = dict(
    enumerate([*EDGE_CASE_TEXTS, "spam " * 50, CLEAN_TEXTS[4].upper()], 200)
)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts = [
        *(CLEAN_TEXTS | DUPLICATE_TEXTS | LOW_QUALITY_TEXTS).items(),
        (5, CLEAN_TEXTS[5]),
        (70, TEXT_WITH_SECRET),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in texts
    ]
    rows.append((None, " ".join(generate_words(71, 40)), "en", "a", None))
    data_dir = write_documents(tmp_path_factory.mktemp("corpus"), rows)
    corpus_pipeline.run(spark, data_dir, data_dir)
    tables = {
        name: read_corpus_table(spark, data_dir, name)
        for name, _ in corpus_pipeline.STAGES
    }
    input_dtypes = read_corpus_table(spark, data_dir, "documents").dtypes
    assert [table.dtypes == input_dtypes for table in tables.values()] == [True] * 4 + [
        False
    ]
    return {name: table.collect() for name, table in tables.items()}


def test_quality_rules_drop_only_low_quality_documents(outputs):
    retained_counts = Counter(row.doc_id for row in outputs["quality_rules"])
    assert retained_counts == Counter([*CLEAN_TEXTS, *DUPLICATE_TEXTS, 5, 70, None])


def test_deduplication_keeps_one_document_per_group(outputs):
    assert Counter(row.doc_id for row in outputs["near_duplicates"]) == Counter(
        [*CLEAN_TEXTS, 70, None]
    )


def test_secrets_are_redacted_and_clean_texts_unchanged(outputs):
    texts = {
        row.doc_id: row.text for row in outputs["secret_scan"] if row.doc_id is not None
    }
    assert texts == CLEAN_TEXTS | {
        70: TEXT_WITH_SECRET.replace("password=made-up-1", "[REDACTED]")
    }
    assert all(row.n_chars == len(row.text) for row in outputs["secret_scan"])


def test_packed_token_counts_match_source_mix_word_counts(outputs):
    assert max(Counter(row.doc_id for row in outputs["source_mix"]).values()) == 2
    mixed_counts, packed_counts = Counter(), Counter()
    for row in outputs["source_mix"]:
        mixed_counts[row.doc_id] += len(split_on_whitespace(row.text))
    for row in outputs["packing"]:
        packed_counts[row.doc_id] += row.n_tokens
    assert packed_counts == mixed_counts


def test_empty_input_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []

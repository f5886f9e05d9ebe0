"""Tests for the quality ledger, filtering policies and rule ablations."""

import pytest
from pyspark.errors import PySparkException

from placelight.llm import quality, queries
from placelight.llm.definitions import load_sql_definition
from placelight.operators.bounded import create_local_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    write_documents,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, run_sql

PHRASE = " ".join(generate_words(0, 9))
# Synthetic texts that fall on either side of a rule's threshold.
TEXTS = {
    "clean": " ".join(generate_words(1, 20)),
    "short": " ".join(generate_words(2, 19)),
    "18 of 60 repeated": " ".join([PHRASE, *generate_words(3, 42), PHRASE]),
    "18 of 59 repeated": " ".join([PHRASE, *generate_words(3, 41), PHRASE]),
    "overlapping": "ha " * 9,
    "one window": "ha " * 8,
    "other case": " ".join([PHRASE, *generate_words(4, 9), PHRASE.title()]),
    "lines": "a b\n\n \na b\n\n \na b\r\na b",
    "symbols": " | ".join(generate_words(5, 30)),
    "shouted symbols": "# ".join(generate_words(6, 30)).upper(),
    "long": " ".join(generate_words(7, 60_000) + generate_words(7, 100)),
}
ROWS = [
    *enumerate([*TEXTS.values(), *EDGE_CASE_TEXTS]),
    (0, TEXTS["clean"]),
    (None, "no id"),
]
LEDGER_SCHEMA = "n_words long, failed_bits long, checked_bits long"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("quality"), ROWS)


@pytest.fixture(scope="module")
def judged(spark, folder):
    return queries.document_quality(spark, folder).collect()


@pytest.mark.parametrize(
    "name, n_words, n_dup_lines, n_repeat_words, base_failed, kept",
    [
        ("clean", 20, 0, 0, False, True),
        ("short", 19, 0, 0, True, False),
        ("18 of 60 repeated", 60, 0, 18, False, True),
        ("18 of 59 repeated", 59, 0, 18, True, False),
        ("overlapping", 9, 0, 9, True, False),
        ("one window", 8, 0, 0, True, False),
        ("other case", 27, 0, 0, False, True),
        ("lines", 8, 2, 0, True, False),
        ("symbols", 59, 0, 0, False, False),
        ("long", 60_100, 0, 200, False, True),
    ],
)
def test_quality_metrics_match_expected_values(
    judged, name, n_words, n_dup_lines, n_repeat_words, base_failed, kept
):
    row = next(row for row in judged if row.doc_id == list(TEXTS).index(name))
    assert (row.n_words, row.n_dup_lines) == (n_words, n_dup_lines)
    assert (row.n_repeat_words, row.base_failed, row.kept) == (
        n_repeat_words,
        base_failed,
        kept,
    )


def test_edge_cases_match_sql_definition(judged, folder):
    columns, expected = run_sql(folder, load_sql_definition("document_quality"))
    assert list(judged[0].asDict()) == columns
    assert_same_rows(judged, expected)


def test_sample_documents_match_sql_definition(spark, small_tables):
    _, expected = run_sql(small_tables, load_sql_definition("document_quality"))
    assert_same_rows(queries.document_quality(spark, small_tables).collect(), expected)


def test_filter_preserves_columns_and_tokenizes_once(spark, folder, judged):
    documents = queries.read_corpus_table(spark, folder, "documents")
    filtered_df = quality.filter_by_policy(documents)
    expected_ids = {row.doc_id for row in judged if row.kept}
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(documents) if row[0] in expected_ids
    ]
    plan = physical_plan(filtered_df, "formatted")
    assert plan.count("regexp_extract_all(") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_ablations_and_policy_comparison_are_computed_from_bitmasks(spark):
    rows = [
        (100, 0, 127),
        (5, 1, 127),
        (7, 1, 127),
        (9, 3, 127),
        (50, 68, 127),
        (30, 64, 127),
    ]
    ledger = create_local_dataframe(spark, rows, LEDGER_SCHEMA)
    ablations = {
        row[0]: row[1:]
        for row in quality.compute_rule_ablations(ledger).collect()
        if row.n_failed
    }
    assert ablations == {
        "too_short": (3, 2, 12, 2),
        "repetitive": (1, 0, 0, 1),
        "symbol_heavy": (1, 1, 50, 0),
    }
    changes = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.STRICT_POLICY
    )
    assert collect_sorted_rows(changes) == [
        (False, False, 3, 21),
        (True, False, 2, 80),
        (True, True, 1, 100),
    ]


def test_policy_with_unevaluated_rule_raises(spark):
    documents = create_local_dataframe(spark, [(1, TEXTS["clean"])], DOCUMENT_SCHEMA)
    ledger = quality.build_ledger(documents, quality.BASE_POLICY.rules)
    with pytest.raises(PySparkException, match="lacks rules of policy version 2"):
        quality.apply_policy(ledger).collect()


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_documents(tmp_path, [])
    assert queries.document_quality(spark, data_dir).collect() == []
    ablations = queries.quality_rule_ablations(spark, data_dir).collect()
    assert {row[1:] for row in ablations} == {(0, 0, 0, 0)}

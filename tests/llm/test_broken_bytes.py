"""Test that operators that run Python code tolerate invalid UTF-8 in crawled text."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placelight.llm import queries

# Synthetic data: Latin-1 bytes and a truncated multi-byte character around a fake password.
MALFORMED_UTF8_SAMPLES = [
    b"caf\xe9 password=made-up\nau lait \xf0\x9f",
    b"\xff\xfe",
    b"plain text",
]


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_secrets,
        queries.document_toxicity,
        queries.near_duplicate_groups,
        queries.paragraph_token_counts,
    ],
)
def test_returns_all_documents_despite_malformed_utf8(spark, tmp_path, query):
    texts = pa.array(MALFORMED_UTF8_SAMPLES).view(pa.string())
    table = pa.table(
        {"doc_id": [1, 2, 3], "text": texts, "lang": ["fr"] * 3, "toxic": [0, 1, 0]}
    )
    for table_name in ("documents", "labels"):
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    assert {row.doc_id for row in query(spark, str(tmp_path)).collect()} == {1, 2, 3}

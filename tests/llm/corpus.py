"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

_DOCUMENT_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CLASHING_COLUMNS = """
    id key row size score rank label words kept count place blob path host rate _salt _key
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "12 34 !?",
    "no\u00a0break\u2003wide\x1cspaces\x85here",
    "Ünï ÜNÏ 😀 𝒜 \x00 İ ß",
    "x" * 70_000,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words, varied enough that different texts do not share a phrase."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(n_words)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_rows(
    data_dir: Path, table_name: str, schema: pa.Schema, rows: Iterable[Sequence]
) -> str:
    """Write a Parquet table with `CLASHING_COLUMNS` appended, padding short rows with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CLASHING_COLUMNS:
        table = table.append_column(column, pa.repeat("extra", table.num_rows))
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write (id, text, language, source) rows to the ``documents`` table."""
    return write_rows(data_dir, "documents", _DOCUMENT_ARROW_SCHEMA, rows)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()

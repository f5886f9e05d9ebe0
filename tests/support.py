"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelight.operators import skew
from placelight.queries.definitions import load_sql_definition
from placelight.sources.schemas import table_schema

# Force the large-data code paths on tiny tables: disable broadcast joins and enable salting.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8kb",
    skew.MIN_BYTES_SETTING: "0",
    skew.SAMPLE_SETTING: "1.0",
}


def write_table(
    data_dir: Path, name: str, rows: Iterable[Mapping], file: str | None = None
) -> None:
    """Write rows as a source table; omitted columns are null. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(table_schema(name)))
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{file or name}.parquet"
    )


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_definition(data_dir: str | Path, name: str) -> list[tuple]:
    """Run the SQL definition of ``name`` and return its rows."""
    return run_sql(data_dir, load_sql_definition(name))[1]


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _same_value(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def assert_matches_definition(df: DataFrame, data_dir: str | Path, name: str) -> None:
    """Assert that a DataFrame's columns and rows match the SQL definition of ``name``."""
    columns, expected = run_sql(data_dir, load_sql_definition(name))
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]

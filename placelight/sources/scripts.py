"""Run and preview warehouse SQL scripts.

Spark parses and plans the SQL. This module only extracts statements and their main clauses,
because Spark's file-based tables do not support UPDATE. Each script runs in an isolated session
where every table is a view, so it cannot modify source tables.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from textwrap import shorten

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelight.operators.bounded import create_local_dataframe
from placelight.sources.files import read_text
from placelight.sources.stages import StageStore
from placelight.sources.warehouse import Warehouse, validate_snapshot_destination

_FLAGS = re.IGNORECASE | re.DOTALL
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_QUOTED_OR_COMMENT = re.compile(rf"({_QUOTED})|--[^\n]*|/\*.*?\*/", re.DOTALL)
_STATEMENT = re.compile(rf"(?:{_QUOTED}|[^;])+", re.DOTALL)
# Storage options between the table name and AS, such as sort keys, do not affect the data.
_CREATE_AS = re.compile(
    r"create\s+(?P<or_replace>or\s+replace\s+)?(?P<kind>(?:\w+\s+)*?)table\s+"
    r"(?P<if_absent>if\s+not\s+exists\s+)?(?P<name>[^\s(]+)"
    r".*?\bas\b(?P<select>[\s(]*(?:select|with)\b.+)",
    _FLAGS,
)
_UPDATE = re.compile(
    r"update\s+(?P<name>\S+)(?:\s+(?:as\s+)?(?P<alias>\w+))?\s+set\b(?P<clauses>.+)",
    _FLAGS,
)
_DROP = re.compile(
    r"drop\s+table\s+(?P<if_present>if\s+exists\s+)?(?P<names>.+?)(?:\s+(?:cascade|restrict))?",
    _FLAGS,
)
_REPORT_SCHEMA = "statement_no int, action string, table_name string, column_names string, preview_rows int"
_ROW_ID = "_script_row"
_NEW_VALUES = "_script_values"


class ScriptError(ValueError):
    """Raised when a script statement cannot be run. The message identifies the statement."""


def split_statements(script: str) -> list[str]:
    """Strip comments and split a script into statements, ignoring semicolons inside quotes."""
    sql = _QUOTED_OR_COMMENT.sub(lambda match: match[1] or " ", script)
    return [
        statement.strip() for statement in _STATEMENT.findall(sql) if statement.strip()
    ]


def preview_script(
    warehouse: Warehouse,
    script_path: str,
    tables: Iterable[str] | None = None,
    max_rows: int = 10,
) -> DataFrame:
    """Print the first rows of each CREATE TABLE AS SELECT and return a per-statement report.

    Other statements are reported as skipped. Each created table is registered as a view so later
    statements can query it. ``tables`` lists the script's input tables and defaults to every
    warehouse table the script mentions.
    """
    script = read_text(warehouse.spark, script_path)
    sandbox = _create_sandbox_session(warehouse, script, tables)
    report = []
    for number, statement in enumerate(split_statements(script), 1):
        ctas_match = _CREATE_AS.fullmatch(statement)
        if not ctas_match:
            report.append((number, "skipped", None, None, None))
            continue
        with _wrap_statement_errors(number, statement):
            result_df = _query(sandbox, ctas_match["select"])
            result_df.createOrReplaceTempView(_normalize_identifier(ctas_match["name"]))
            preview = result_df.limit(max_rows).toArrow()
        print(f"{ctas_match['name']}:\n{preview.to_pandas().to_string(index=False)}")
        columns = ",".join(result_df.columns)
        report.append(
            (number, "previewed", ctas_match["name"], columns, preview.num_rows)
        )
    return create_local_dataframe(warehouse.spark, report, _REPORT_SCHEMA)


def run_script(
    source: Warehouse,
    script_path: str,
    output_dir: str,
    tables: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Run CREATE TABLE AS SELECT, UPDATE, UPDATE FROM and DROP TABLE statements in order.

    Once all statements succeed, the non-temporary tables that were created and not dropped are
    published to ``output_dir``, read back and returned. Updates and drops of source tables are
    visible only to the rest of the script. UPDATE FROM never duplicates a row: if several rows
    match, the one with the greatest new values is used. Other statement types are rejected before
    execution starts. Names are case-insensitive and schema qualifiers are ignored.
    """
    script = read_text(source.spark, script_path)
    run = _ScriptRun(_create_sandbox_session(source, script, tables))
    statements = list(enumerate(split_statements(script), 1))
    for number, statement in statements:
        with _wrap_statement_errors(number, statement):
            run.step_for(statement)
    output = Warehouse(source.spark, output_dir)
    try:
        for number, statement in statements:
            with _wrap_statement_errors(number, statement):
                run.step_for(statement)()
        validate_snapshot_destination(
            source, output_dir, set(run.kept) & set(source.names())
        )
        return {name: output.publish(name, run.table(name)) for name in run.kept}
    finally:
        run.stages.drop_all()


class _ScriptRun:
    """Table state for a running script. Each stored table has a hidden row ID for UPDATE FROM."""

    def __init__(self, sandbox: SparkSession):
        self._spark = sandbox
        self.stages = StageStore(sandbox)
        self.kept: list[str] = []

    def step_for(self, statement: str) -> Callable[[], None]:
        handlers = {_CREATE_AS: self._create, _UPDATE: self._update, _DROP: self._drop}
        for pattern, handler in handlers.items():
            if match := pattern.fullmatch(statement):
                return partial(handler, **match.groupdict())
        raise ValueError(
            "only CREATE TABLE AS SELECT, UPDATE and DROP TABLE can be run"
        )

    def table(self, name: str) -> DataFrame:
        return self._spark.table(name)

    def _create(
        self, name: str, select: str, kind: str, or_replace: str, if_absent: str
    ) -> None:
        name = _normalize_identifier(name)
        if self._spark.catalog.tableExists(name) and not or_replace:
            if if_absent:
                return
            raise ValueError(f"table {name} already exists")
        self._store(name, _query(self._spark, select))
        if "temp" not in kind.lower() and name not in self.kept:
            self.kept.append(name)

    def _update(self, name: str, alias: str | None, clauses: str) -> None:
        name = _normalize_identifier(name)
        if name not in self.stages:
            self._store(name, self.table(name))
        target_df = self.stages[name]
        alias = alias or name
        target_df.createOrReplaceTempView("_script_target")
        clauses, *condition = _split_top_level(clauses, r"\bwhere\b")
        assignments, *sources = _split_top_level(clauses, r"\bfrom\b")
        set_exprs = {}
        for column, _, value in (
            assignment.partition("=")
            for assignment in _split_top_level(assignments, ",")
        ):
            [(column, dtype)] = target_df.select(_normalize_identifier(column)).dtypes
            set_exprs[column] = f"CAST(({value}) AS {dtype}) AS `{column}`"
        struct_expr = f"struct({', '.join(set_exprs.values())})"
        condition = "".join(condition) or "true"
        if sources:
            matches_sql = (
                f"SELECT {_ROW_ID}, max({struct_expr}) AS {_NEW_VALUES} FROM _script_target {alias},"
                f" {''.join(sources)} WHERE {condition} GROUP BY {_ROW_ID}"
            )
            with_updates_df = target_df.join(
                _query(self._spark, matches_sql), _ROW_ID, "left"
            )
        else:
            case_expr = f"CASE WHEN {condition} THEN {struct_expr} END AS {_NEW_VALUES}"
            with_updates_df = _query(
                self._spark, f"SELECT *, {case_expr} FROM _script_target {alias}"
            )

        def apply_update(column: str) -> Column:
            if column.lower() not in set_exprs:
                return F.col(column)
            is_unchanged = F.col(_NEW_VALUES).isNull()
            return F.when(is_unchanged, F.col(column)).otherwise(
                F.col(_NEW_VALUES)[column]
            )

        columns = self.table(name).columns
        self._store(
            name, with_updates_df.select(*map(apply_update, columns)).toDF(*columns)
        )

    def _drop(self, names: str, if_present: str) -> None:
        for name in map(_normalize_identifier, names.split(",")):
            if not self._spark.catalog.dropTempView(name) and not if_present:
                raise ValueError(f"table {name} does not exist")
            self.stages.drop(name)
            self.kept = [table_name for table_name in self.kept if table_name != name]

    def _store(self, name: str, df: DataFrame) -> None:
        # Cast untyped NULL columns to string to match warehouse behavior.
        null_casts = {
            column: F.lit(None).cast("string")
            for column, dtype in df.dtypes
            if dtype == "void"
        }
        indexed_df = df.withColumns(
            {**null_casts, _ROW_ID: F.monotonically_increasing_id()}
        )
        self.stages.create(name, indexed_df).drop(_ROW_ID).createOrReplaceTempView(name)


def _create_sandbox_session(
    warehouse: Warehouse, script: str, tables: Iterable[str] | None
) -> SparkSession:
    spark = warehouse.spark
    sandbox = warehouse.spark.newSession()
    for key, value in spark.conf.getAll.items() - sandbox.conf.getAll.items():
        try:
            sandbox.conf.set(key, value)
        except PySparkException as error:
            # Application-level settings cannot be set per session and are already shared.
            if error.getCondition() not in (
                "CANNOT_MODIFY_CONFIG",
                "CANNOT_MODIFY_STATIC_CONFIG",
            ):
                raise
    if tables is None:
        tokens = set(re.findall(r"\w+", script.lower()))
        tables = [name for name in warehouse.names() if name.lower() in tokens]
    for name in tables:
        replace(warehouse, spark=sandbox).read(name).createOrReplaceTempView(name)
    return sandbox


def _query(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL as a subquery so it cannot execute a command that modifies data."""
    return spark.sql(f"SELECT * FROM ({query})")


def _normalize_identifier(name: str) -> str:
    return name.rpartition(".")[2].strip().strip('"`').lower()


def _split_top_level(text: str, separator: str) -> list[str]:
    """Split on a regex, ignoring matches inside quotes, parentheses or DISTINCT FROM."""
    parts, start, depth = [], 0, 0
    for match in re.finditer(
        rf"{_QUOTED}|\bdistinct\s+from\b|[()]|({separator})", text, _FLAGS
    ):
        depth += (match[0] == "(") - (match[0] == ")")
        if match[1] and depth == 0:
            parts.append(text[start : match.start()])
            start = match.end()
    return [*parts, text[start:]]


@contextmanager
def _wrap_statement_errors(number: int, statement: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, ValueError) as error:
        raise ScriptError(
            f"Statement {number} ({shorten(statement, 60)}): {error}"
        ) from error

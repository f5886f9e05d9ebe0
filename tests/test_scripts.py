"""Test SQL script execution against DuckDB running the same statements."""

import duckdb
import pytest

from placelight.cli import main
from placelight.sources.scripts import ScriptError, preview_script, run_script
from placelight.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_sorted_rows

SCRIPT = """
    DROP TABLE IF EXISTS places;
    CREATE TABLE Places AS SELECT location_id, tenant_id, industry, country, web FROM locations;
    UPDATE tenants SET industry = upper(industry);
    UPDATE places AS p SET industry = coalesce(p.industry, t.industry), Web = NULL
        FROM tenants t WHERE p.tenant_id = t.tenant_id AND p.location_id > 2;
    update places set country = industry, industry = country where country <> 'US';
    UPDATE places SET web = concat('a, b', ' where ', ';from'),
        tenant_id = CASE WHEN web IS DISTINCT FROM NULL THEN -1 ELSE tenant_id END
        WHERE location_id IN (SELECT location_id FROM locations WHERE location_id % 2 = 0);
    CREATE TEMP TABLE sizes AS SELECT country, count(*) AS n FROM places GROUP BY country;
    CREATE TABLE gone AS SELECT 1 AS one;
    DROP TABLE gone;
    CREATE TABLE IF NOT EXISTS places AS SELECT 1 AS one;
    CREATE TABLE total AS SELECT max(n) AS n FROM sizes;
"""


@pytest.fixture
def script(tmp_path):
    def write_script(sql: str) -> str:
        (tmp_path / "script.sql").write_text(sql)
        return str(tmp_path / "script.sql")

    return write_script


def test_sequential_statements_match_duckdb(spark, odd_tables, script, tmp_path):
    source = Warehouse(spark, odd_tables)
    output = Warehouse(spark, str(tmp_path / "output"))
    original_tenants = collect_sorted_rows(source.read("tenants"))
    main(
        [
            "run-script",
            "--data",
            odd_tables,
            "--script",
            script(SCRIPT),
            "--output",
            output.root,
        ]
    )

    assert output.names() == ["places", "total"]
    assert collect_sorted_rows(source.read("tenants")) == original_tenants
    with duckdb.connect() as conn:
        for name in ("locations", "tenants"):
            conn.execute(f"CREATE TABLE {name} AS FROM '{source.address(name)}'")
        conn.execute(SCRIPT)
        for name in output.names():
            expected = conn.execute(f"FROM {name}").fetchall()
            assert_same_rows(output.read(name).collect(), expected)


def test_update_preserves_row_count_with_duplicate_join_keys(
    spark, odd_tables, script, tmp_path
):
    sql = """
        CREATE TABLE t AS SELECT k, NULL AS v FROM VALUES (1), (1), (2), (NULL) AS rows(k);
        UPDATE t SET v = s.v FROM VALUES (1, 'a'), (1, 'b') AS s(k, v) WHERE t.k = s.k
    """
    tables = run_script(Warehouse(spark, odd_tables), script(sql), str(tmp_path))
    assert collect_sorted_rows(tables["t"]) == [
        (1, "b"),
        (1, "b"),
        (2, None),
        (None, None),
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "DELETE FROM t",
        "DROP TABLE absent",
        "UPDATE t SET absent = 1",
        "CREATE TABLE t AS SELECT 2",
    ],
)
def test_script_reports_failing_statement_and_publishes_nothing(
    spark, odd_tables, script, tmp_path, statement
):
    path = script(f"CREATE TABLE t AS SELECT 1 AS one; {statement}")
    with pytest.raises(ScriptError, match=rf"Statement 2 \({statement}\)"):
        run_script(Warehouse(spark, odd_tables), path, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_preview_reports_failing_statement(spark, odd_tables, script):
    path = script("DROP TABLE t; CREATE TABLE t AS SELECT absent FROM tenants")
    with pytest.raises(ScriptError, match="Statement 2"):
        preview_script(Warehouse(spark, odd_tables), path)


def test_script_does_not_modify_application_settings(
    spark, odd_tables, tmp_path, monkeypatch
):
    (tmp_path / "script.sql").write_text("CREATE TABLE one AS SELECT 1 AS one;")
    session = spark.newSession()
    original_get_all = type(spark.conf).getAll.fget
    session_conf = session.conf
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    patched_get_all = property(
        lambda conf: original_get_all(conf)
        | (overrides if conf is session_conf else {})
    )
    monkeypatch.setattr(type(session_conf), "getAll", patched_get_all)
    source = Warehouse(session, odd_tables)
    tables = run_script(source, str(tmp_path / "script.sql"), str(tmp_path / "output"))
    assert collect_sorted_rows(tables["one"]) == [(1,)]

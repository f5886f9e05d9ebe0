"""Tests for warehouse tables, snapshots, staging tables, versioned tables, CSV and SQL scripts."""

import csv
import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placelight.operators.bounded import create_local_dataframe
from placelight.queries.warehouse import warehouse_snapshot
from placelight.sources import files, scratch
from placelight.sources.schemas import SCORING_TABLES, TABLE_COLUMNS
from placelight.sources.scripts import preview_script, split_statements
from placelight.sources.stages import StageStore
from placelight.sources.versioned import VersionedTable, upsert_by
from placelight.sources.warehouse import SchemaMismatchError, Warehouse, snapshot
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

# Synthetic test data: all short combinations of characters that need special handling in CSV.
CSV_PARTS = ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\x00", "\ufeff", "😀"]
CSV_TEXTS = [
    "".join(chars)
    for n in (1, 2, 3)
    for chars in itertools.product(CSV_PARTS, repeat=n)
]
CSV_TEXTS += ["NULL", "n/a", "NaN", "text,id", "word " * 400_000]


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_snapshot_preserves_row_null_and_distinct_counts(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name})"
        f" FROM {table}"
        for table in SCORING_TABLES
        for name in TABLE_COLUMNS[table]
    )
    assert_same_rows(
        warehouse_snapshot(spark, data_dir).collect(), run_sql(data_dir, counts_sql)[1]
    )


@pytest.mark.parametrize(
    "kind, options", [("orc", {}), ("json", {}), ("csv", {"header": "true"})]
)
def test_snapshot_reads_other_formats_and_overwrites_previous_copy(
    spark, tmp_path, kind, options
):
    source = Warehouse(spark, str(tmp_path / "source"), kind, options)
    for rows in ([(1, "care"), (2, "food")], [(3, "care"), (3, None)]):
        source.publish(
            "tenants",
            create_local_dataframe(spark, rows, "tenant_id long, industry string"),
        )
        assert (
            collect_sorted_rows(
                snapshot(source, str(tmp_path / "copy"), ["tenants"])["tenants"]
            )
            == rows
        )


def test_snapshot_fails_on_schema_mismatch(spark, tmp_path):
    source = Warehouse(spark, str(tmp_path / "source"))
    source.publish(
        "tenants", create_local_dataframe(spark, [("1",)], "tenant_id string")
    )
    expected_message = "tenant_id is string, not bigint; industry is missing"
    with pytest.raises(SchemaMismatchError, match=expected_message):
        snapshot(source, str(tmp_path / "copy"), ["tenants"])
    assert not (tmp_path / "copy").exists()


def test_snapshot_rejects_overwriting_source_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="overwrite their own sources"):
        snapshot(Warehouse(spark, str(tmp_path)), f"file:{tmp_path}/")


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_failed_publish_preserves_existing_rows(spark, tmp_path, kind):
    warehouse = Warehouse(spark, str(tmp_path), kind)
    numbers_df = warehouse.publish("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.publish(
            "numbers", spark.range(0, 9, 1, 1).selectExpr("1 / (id - 8) AS id")
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    assert [path.name for path in tmp_path.iterdir()] == [f"numbers.{kind}"]

    assert collect_sorted_rows(
        warehouse.publish("numbers", numbers_df.filter("id > 1"))
    ) == [(2,)]
    [replaced_path] = (tmp_path / files.REPLACED_FOLDER).iterdir()
    assert spark.read.load(str(replaced_path), kind).count() == 3


def test_jdbc_options_enable_truncate_and_are_hidden_from_repr(spark):
    # Dummy connection details for testing.
    options = {"url": "jdbc:example://host/db", "password": "made-up"}
    database = Warehouse(
        spark, "crawl", "jdbc", options, {"tenants": {"numPartitions": "4"}}
    )
    table_options = {
        "dbtable": "crawl.tenants",
        "truncate": "true",
        "numPartitions": "4",
    }
    assert database.options_for("tenants") == options | table_options | {
        "preferTimestampNTZ": "true"
    }
    assert "made-up" not in repr(database)


def test_stage_store_supports_self_referencing_updates_and_idempotent_drop(spark):
    stages = StageStore(spark)
    stages.create("numbers", spark.range(3))
    stages.set_column("numbers", "id", F.col("id") * 2)
    stages.create_as("total", "SELECT sum(id) FROM {numbers}", stored=False)
    with pytest.raises(PySparkException):
        stages.set_column("numbers", "id", F.col("id") / 0)
    assert collect_sorted_rows(stages["numbers"]) == [(0,), (2,), (4,)]
    assert collect_sorted_rows(stages["total"]) == [(6,)]

    path = stages.path("numbers")
    stages.drop("numbers")
    stages.drop("numbers")
    assert "numbers" not in stages
    assert not files.exists(spark, path)


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.temporary_tables():
        file = Path(
            urlparse(
                scratch.materialize(spark.range(3), "numbers").inputFiles()[0]
            ).path
        )
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_versioned_table_upserts_idempotently_and_compacts(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, upsert_by(["key"]), max_changes=2)
    expected = {}
    for version, keys in enumerate([[1, 2, None], [2], [None, 3], [1]]):
        for value in (version, -1):
            rows = [(key, value) for key in keys]
            table.add(
                create_local_dataframe(spark, rows, "key int, value int"), version
            )
        expected |= dict.fromkeys(keys, version)
        assert_same_rows(table.read().collect(), expected.items())
    assert len(list(tmp_path.glob("*-full-*"))) == 1


def test_versioned_table_ignores_uncommitted_write(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.add(spark.range(2), 0)
    spark.range(50, 60).write.parquet(str(tmp_path / f"{1:019d}-change-broken"))
    assert table.version() == 0
    table.add(spark.range(2, 3), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_append_only_table_compacts_and_prunes_date_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, max_changes=2, by_day="day")
    days = [date(2024, 1, 1), date(2024, 1, 2), None]
    rows = [(version, days[version % 3]) for version in range(10)]
    for row in rows:
        table.add(create_local_dataframe(spark, [row], "id long, day date"), row[0])
    assert_same_rows(
        table.read_with_versions().collect(), [(*row, row[0]) for row in rows]
    )
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 2
    null_date_df = table.read_with_versions([None, date(2030, 1, 1)])
    assert (
        collect_sorted_rows(null_date_df.select("id")),
        len(null_date_df.inputFiles()),
    ) == ([(2,), (5,), (8,)], 1)
    assert table.read_with_versions([]).collect() == []


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """
        select 'a;b', "c;d", `e;f`; -- it's; a note
        select /* ; */ '--' ;; select 'it''s;'
    """
    statements = [" ".join(statement.split()) for statement in split_statements(script)]
    assert statements == [
        "select 'a;b', \"c;d\", `e;f`",
        "select '--'",
        "select 'it''s;'",
    ]


def test_script_preview_shows_rows_without_modifying_tables(
    spark, odd_tables, tmp_path, capsys
):
    script = tmp_path / "script.sql"
    script.write_text("""
        DROP TABLE locations;
        create temp table work.ids as select location_id, web from locations;
        Update locations set web = NULL;
        CREATE TABLE first_ids SORTKEY (1) AS (SELECT location_id FROM ids WHERE location_id < 4);
        CREATE TABLE plain (a int, b int GENERATED ALWAYS AS (a + 1));
        """)
    report_df = preview_script(Warehouse(spark, odd_tables), str(script), ["locations"])
    assert collect_sorted_rows(report_df) == [
        (1, "skipped", None, None, None),
        (2, "previewed", "work.ids", "location_id,web", 10),
        (3, "skipped", None, None, None),
        (4, "previewed", "first_ids", "location_id", 3),
        (5, "skipped", None, None, None),
    ]
    assert "first_ids" in capsys.readouterr().out
    assert not spark.catalog.tableExists("first_ids")

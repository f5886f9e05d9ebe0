"""Read, validate, publish and snapshot named tables in a directory or database."""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from placelight.concurrency import run_in_parallel
from placelight.sources.files import is_same_path, join_path, list_names, replacing
from placelight.sources.schemas import SCORING_TABLES, TABLE_COLUMNS, table_schema

# Write options for the large Parquet tables of a run, which are mostly URLs and other text.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Formats that store tables as plain directories, without transaction support.
_FILE_FORMATS = ("parquet", "orc", "avro", "csv", "json", "xml")
# Formats whose files do not record column types.
_UNTYPED_FORMATS = ("csv", "json")
# Truncating instead of dropping keeps a published table's grants and indexes.
_JDBC_OPTIONS = {"truncate": "true", "preferTimestampNTZ": "true"}
_SECRET_OPTION = re.compile("password|secret|token|credential|key$", re.IGNORECASE)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables backed by any Spark data source.

    Attributes:
        root: Directory containing one ``<table>.<format>`` per table, or the schema for JDBC.
        format: Name of the Spark data source.
        options: Data source options, such as ``header`` or a JDBC ``url`` and credentials.
        table_options: Additional per-table options, such as the JDBC ``partitionColumn`` and
            bounds for reading a large table in parallel.
    """

    spark: SparkSession = field(repr=False)
    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )

    def address(self, name: str) -> str:
        """Return the table's path, or its qualified name in a database."""
        if self.format == "jdbc":
            return f"{self.root}.{name}"
        return join_path(self.root, f"{name}.{self.format}")

    def options_for(self, name: str) -> dict[str, str]:
        """Return the merged data source options for a table."""
        if self.format == "jdbc":
            base_options = {"dbtable": self.address(name), **_JDBC_OPTIONS}
        else:
            base_options = {"path": self.address(name)}
        return {**base_options, **self.options, **self.table_options.get(name, {})}

    def fingerprint(self) -> str:
        """Return a warehouse id that exposes no options and is stable across password changes."""

        def drop_secrets(options: Mapping[str, str]) -> dict[str, str]:
            return {
                key: str(options[key])
                for key in options
                if not _SECRET_OPTION.search(key)
            }

        by_table = {
            name: drop_secrets(options) for name, options in self.table_options.items()
        }
        serialized = json.dumps([drop_secrets(self.options), by_table], sort_keys=True)
        return f"{self.format} {self.root} {hashlib.sha256(serialized.encode()).hexdigest()[:16]}"

    def names(self) -> list[str]:
        """List the tables under ``root``. For JDBC, return the declared sources without a query."""
        if self.format == "jdbc":
            return list(TABLE_COLUMNS)
        entries = (name.rpartition(".") for name in list_names(self.spark, self.root))
        return [name for name, _, suffix in entries if suffix == self.format]

    def read(self, name: str) -> DataFrame:
        """Read a table. Source tables use their declared schema to avoid schema inference."""
        reader = self._reader(name)
        if name not in TABLE_COLUMNS:
            return reader.load()
        if self.format == "jdbc":
            return reader.load().select(*TABLE_COLUMNS[name])
        if self.format in _UNTYPED_FORMATS:
            reader = reader.options(mode="FAILFAST", enforceSchema=False)
        return reader.schema(table_schema(name)).load()

    def check(self, name: str) -> None:
        """Raise `SchemaMismatchError` unless a source table has its declared columns and types.

        Types are not checked for text formats, where a malformed value fails the read instead.
        """
        actual_types = dict(self._reader(name).load().dtypes)
        errors = []
        for column, expected_type in TABLE_COLUMNS[name].items():
            if column not in actual_types:
                errors.append(f"{column} is missing")
            elif (
                actual_types[column] != expected_type
                and self.format not in _UNTYPED_FORMATS
            ):
                errors.append(
                    f"{column} is {actual_types[column]}, not {expected_type}"
                )
        if errors:
            raise SchemaMismatchError(f"Table {name}: {'; '.join(errors)}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` (full refresh) and return the published table.

        Files are staged next to the table and then swapped in, so a failed refresh loses no data.
        """
        options = self.options_for(name)
        writer = df.write.format(self.format).options(**options)
        if self.format in _FILE_FORMATS:
            with replacing(self.spark, options["path"]) as staging_path:
                writer.option("path", staging_path).save()
        else:
            writer.mode("overwrite").save()
        reader = self._reader(name)
        return (
            reader.load() if self.format == "jdbc" else reader.schema(df.schema).load()
        )

    def _reader(self, name: str):
        return self.spark.read.format(self.format).options(**self.options_for(name))


def validate_snapshot_destination(
    source: Warehouse, snapshot_dir: str, names: Iterable[str] = SCORING_TABLES
) -> None:
    """Raise if a snapshot under ``snapshot_dir`` would overwrite its source table."""
    target = Warehouse(source.spark, snapshot_dir)
    for name in names:
        source_path = source.options_for(name).get("path")
        if source_path and is_same_path(
            source.spark, source_path, target.address(name)
        ):
            raise ValueError(
                f"Snapshots in {snapshot_dir} would overwrite their own sources"
            )


def snapshot(
    source: Warehouse,
    snapshot_dir: str,
    names: Iterable[str] = SCORING_TABLES,
    on_copied: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Copy source tables, unchanged, to Parquet under ``snapshot_dir`` and return the copies.

    All schemas are validated first, so an invalid source never leaves a mix of old and new
    snapshots. ``on_copied`` is called with each table's name as soon as its copy completes.
    """
    names = list(names)
    target = Warehouse(source.spark, snapshot_dir, options=COMPRESSION_OPTIONS)

    def copy_table(name: str) -> DataFrame:
        snapshot_df = target.publish(name, source.read(name))
        if on_copied:
            on_copied(name)
        return snapshot_df

    validate_snapshot_destination(source, snapshot_dir, names)
    run_in_parallel(source.spark, source.check, names)
    return run_in_parallel(source.spark, copy_table, names)

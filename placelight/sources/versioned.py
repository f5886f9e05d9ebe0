"""A versioned Parquet table that supports idempotent appends and upserts without a rewrite."""

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelight.operators.bounded import create_local_dataframe
from placelight.sources import files

VERSION_COLUMN = "table_version"

_MANIFEST = "_manifest.json"
_COMMIT_MARKER = "_COMMITTED"
_FOLDER_NAME = re.compile(r"\d+-(change|merged|full)-\w+")
_DAY_COLUMN = "table_day"
_NULL_DAY_PARTITION = "none"

Merge = Callable[[DataFrame], DataFrame]


def upsert_by(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the latest row per key, treating nulls as equal."""

    def merge(df: DataFrame) -> DataFrame:
        # A key has at most one row per active version, so the window partitions are small.
        row_num = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(VERSION_COLUMN))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")

    return merge


class _Manifest(NamedTuple):
    """Table metadata for one version. Each part is a (directory name, compaction level) pair."""

    version: int
    parts: list[tuple[str, int]]
    schema: dict
    notes: dict


class VersionedTable:
    """A table that stores each write in a new directory under a version, such as a batch id.

    Write cost is proportional to the changed rows. Each write commits a manifest of all active
    directories, so readers open one small file and never see a partial write. Writing a version
    that the table has already reached is a no-op, so batch replays and job retries are idempotent.
    Concurrent writers are not supported. Directories that the latest manifest does not reference
    are never read again and may be expired.

    Args:
        merge: Reduces rows from multiple versions to the table's contents by selecting or
            aggregating rows per key. It must accept its own output. None keeps all rows.
        max_changes: Directory count above which compaction runs. With a merge function, all
            directories are compacted into one full copy. Otherwise only those at the same
            compaction level are combined, so each row is rewritten at most a few times.
        by_day: Date column to partition by, which lets `read_with_versions` prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge | None = None,
        max_changes: int = 16,
        by_day: str | None = None,
    ):
        self._spark = spark
        self._path = str(path)
        self._merge = merge
        self._max_changes = max_changes
        self._by_day = by_day

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        manifest = self._manifest()
        return manifest.version if manifest else None

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest commit."""
        manifest = self._manifest()
        return manifest.notes if manifest else {}

    def has_reached(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def replace(
        self, df: DataFrame, version: int, notes: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        if not self.has_reached(version):
            df = _with_version(df, version)
            self._commit(
                version, [(self._write(df, version, "full"), 0)], df.schema, notes
            )

    def add(self, df: DataFrame, version: int, notes: Mapping | None = None) -> None:
        """Append ``df``, or upsert it (at most one row per key) if a merge function is set."""
        manifest = self._manifest()
        if manifest and manifest.version >= version:
            return
        df = _with_version(df, version)
        parts = [
            *(manifest.parts if manifest else []),
            (self._write(df, version, "change"), 0),
        ]
        self._commit(
            version, self._compacted(parts, df.schema, version), df.schema, notes
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        return self.read_with_versions().drop(VERSION_COLUMN)

    def read_with_versions(
        self, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Return the current rows with their version column, unless the merge function drops it.

        If the table is partitioned by day, pass ``days`` to read only those partitions.
        """
        manifest = self._manifest()
        if not manifest:
            raise FileNotFoundError(f"Nothing has been written to {self._path}")
        folders = [name for name, _ in manifest.parts]
        if days is not None:
            selected_partitions = {
                f"{_DAY_COLUMN}={day or _NULL_DAY_PARTITION}" for day in days
            }
            folders = [
                files.join_path(folder, partition)
                for folder in folders
                for partition in files.list_names(self._spark, self._at(folder))
                if partition in selected_partitions
            ]
        df = self._read(folders, StructType.fromJson(manifest.schema))
        return self._merge(df) if self._merge and len(manifest.parts) > 1 else df

    def _compacted(
        self, parts: list[tuple[str, int]], schema: StructType, version: int
    ) -> list[tuple[str, int]]:
        if self._merge and len(parts) > self._max_changes:
            merged = self._merge(self._read([name for name, _ in parts], schema))
            return [(self._write(_with_version(merged, version), version, "full"), 0)]
        level = 0
        while (
            len(folders := [name for name, lvl in parts if lvl == level])
            > self._max_changes
        ):
            level += 1
            merged = self._write(
                self._read(folders, schema).hint("rebalance"), version, "merged"
            )
            parts = [
                *(part for part in parts if part[0] not in folders),
                (merged, level),
            ]
        return parts

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_dataframe(self._spark, [], schema.toDDL())
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._at, folders))

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        folder = f"{version:019d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if self._by_day:
            day = F.coalesce(
                F.col(self._by_day).cast("string"), F.lit(_NULL_DAY_PARTITION)
            )
            writer = (
                df.withColumn(_DAY_COLUMN, day)
                .hint("rebalance", _DAY_COLUMN)
                .write.partitionBy(_DAY_COLUMN)
            )
        writer.parquet(self._at(folder))
        return folder

    def _commit(
        self,
        version: int,
        parts: list[tuple[str, int]],
        schema: StructType,
        notes: Mapping | None,
    ) -> None:
        manifest = _Manifest(version, parts, schema.jsonValue(), dict(notes or {}))
        latest, _ = parts[-1]
        files.create_text(
            self._spark, self._at(latest, _MANIFEST), json.dumps(manifest._asdict())
        )
        files.create_text(self._spark, self._at(latest, _COMMIT_MARKER))

    def _manifest(self) -> _Manifest | None:
        folders = filter(
            _FOLDER_NAME.fullmatch, files.list_names(self._spark, self._path)
        )
        for folder in sorted(folders, reverse=True):
            if files.exists(self._spark, self._at(folder, _COMMIT_MARKER)):
                manifest_json = files.read_text(
                    self._spark, self._at(folder, _MANIFEST)
                )
                return _Manifest(**json.loads(manifest_json))
        return None

    def _at(self, *segments: str) -> str:
        return files.join_path(self._path, *segments)


def _with_version(df: DataFrame, version: int) -> DataFrame:
    if VERSION_COLUMN in df.columns:
        return df
    return df.withColumn(VERSION_COLUMN, F.lit(version).cast("long"))

"""Base class for streaming jobs: file source, checkpointing and exactly-once writes."""

import json
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placelight.operators.bounded import create_local_dataframe
from placelight.sources import files
from placelight.sources.schemas import table_schema
from placelight.sources.scratch import temporary_tables
from placelight.sources.versioned import Merge, VersionedTable


class CheckpointMismatchError(RuntimeError):
    """Raised when a table and its checkpoint do not belong to the same streaming query."""


class FileStreamJob(ABC):
    """Incrementally updates a table under ``output_dir`` from Parquet files in ``input_path``.

    A job restarted with the same paths resumes from its checkpoint. Each micro-batch is written
    under its batch id, so replays after a failure are idempotent. Batch ids are scoped to one
    checkpoint, so a table without its checkpoint, or vice versa, raises
    `CheckpointMismatchError`. All state is stored in tables rather than on executors.

    Args:
        input_path: A directory, file or glob pattern.
        files_per_batch: Maximum files per micro-batch, which limits batch size during a backlog.
    """

    source_table: ClassVar[str]
    target_table: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_dir: str,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self._inbox = str(input_path)
        self._files_per_batch = files_per_batch
        self._checkpoint = files.join_path(
            output_dir, "_checkpoints", self.target_table
        )
        table_path = files.join_path(output_dir, self.target_table)
        self.table = VersionedTable(spark, table_path, self.merge())

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Select the source rows and columns that the job needs."""
        return source_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Transform a prepared micro-batch into the rows to add to the table."""
        return batch_df

    @abstractmethod
    def merge(self) -> Merge | None:
        """Return the function that merges changes across batches, or None if append-only."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. The target table is written last and commits the batch."""
        self.table.add(self.changes(batch_df), batch_id, self._notes())

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``, or ``availableNow``."""
        self._require_own_checkpoint()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(self._arrivals())
            .writeStream.option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def read(self) -> DataFrame:
        """Return the current contents of the target table."""
        return (
            self.changes(self._nothing())
            if self.table.version() is None
            else self.table.read()
        )

    def _nothing(self) -> DataFrame:
        return self.prepare(
            create_local_dataframe(self.spark, [], table_schema(self.source_table))
        )

    def _tables(self) -> list[VersionedTable]:
        """Return the tables that must be consistent with the checkpoint."""
        return [self.table]

    def _notes(self) -> dict[str, str | None]:
        """Return the commit metadata for each write: the checkpoint's streaming query id."""
        metadata_path = files.join_path(self._checkpoint, "metadata")
        if not files.exists(self.spark, metadata_path):
            return {"stream_id": None}
        return {
            "stream_id": json.loads(files.read_text(self.spark, metadata_path))["id"]
        }

    def _require_own_checkpoint(self) -> None:
        commits = files.list_names(
            self.spark, files.join_path(self._checkpoint, "commits")
        )

        def matches_checkpoint(table: VersionedTable) -> bool:
            return (
                not commits
                if table.version() is None
                else table.notes() == self._notes()
            )

        if not all(map(matches_checkpoint, self._tables())):
            raise CheckpointMismatchError(
                f"Table {self.target_table} was not written under the checkpoint "
                f"{self._checkpoint}; restore the pair, or start over in a new output folder"
            )

    def _arrivals(self) -> DataFrame:
        path = self._inbox
        if files.is_file(self.spark, path):
            # The file source requires a directory or glob, so build a glob for this one file.
            parent_dir, separator, filename = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{filename}}}"
        reader = self.spark.readStream.schema(table_schema(self.source_table))
        return reader.option("maxFilesPerTrigger", self._files_per_batch).parquet(path)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has_reached(batch_id):
            with temporary_tables():
                self.write(batch_df, batch_id)

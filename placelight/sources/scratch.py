"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Writing a table truncates lineage and survives executor loss. Unlike an RDD checkpoint, it also
gives downstream steps column pruning and accurate size statistics for join planning.
"""

import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from placelight.session import is_local_mode
from placelight.sources.files import exists, hadoop_path, join_path
from placelight.sources.warehouse import COMPRESSION_OPTIONS

_PROCESS_FOLDER = f"placelight-{uuid.uuid4().hex}"
_PERSISTENT_FOLDER = "placelight-stages"
_scoped_folders: ContextVar[list["ScratchFolder"]] = ContextVar("scoped_folders")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only on one machine may it be unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if root.startswith("file:") and not is_local_mode(spark):
            warnings.warn(
                f"{root} must be a mount that all executors share", stacklevel=1
            )
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="placelight-")
    _create_app_temp_folder(spark, temp_folder)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def _create_app_temp_folder(spark: SparkSession, folder: str) -> None:
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)


class ScratchFolder:
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        parent = join_path(get_checkpoint_root(spark), _PROCESS_FOLDER)
        if not exists(spark, parent):
            _create_app_temp_folder(spark, parent)
        self._path = _make_unique_path(parent, label)

    @property
    def path(self) -> str:
        """The folder path, which does not exist until the first write."""
        return self._path

    def store(self, df: DataFrame) -> DataFrame:
        """Append a DataFrame to the folder and return the folder's full contents."""
        df.write.mode("append").parquet(self._path)
        return df.sparkSession.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the folder now, invalidating any DataFrames that read from it."""
        file_system, jvm_path = hadoop_path(self._spark, self._path)
        file_system.delete(jvm_path, True)


class RunFolder:
    """Storage for the intermediate tables of one job run, shared across retries.

    The folder persists after the application exits and contains only that run's tables.
    """

    def __init__(self, spark: SparkSession, run_id: uuid.UUID):
        self._spark = spark
        self._path = join_path(
            get_checkpoint_root(spark), _PERSISTENT_FOLDER, run_id.hex
        )

    def store(self, df: DataFrame, label: str) -> str:
        """Write a DataFrame as a new table and return its path."""
        path = _make_unique_path(self._path, label)
        df.write.options(**COMPRESSION_OPTIONS).parquet(path)
        return path

    def discard(self) -> None:
        """Delete all of the run's tables."""
        file_system, jvm_path = hadoop_path(self._spark, self._path)
        file_system.delete(jvm_path, True)


def _make_unique_path(parent: str, label: str) -> str:
    return join_path(parent, f"{uuid.uuid4().hex[:12]}-{label.replace('/', '_')}")


class IterationCheckpoint:
    """A rolling checkpoint that keeps only the latest iteration of a loop."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ScratchFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous checkpoint, and read it back."""
        previous_folder, self._folder = self._folder, ScratchFolder(
            df.sparkSession, self._label
        )
        checkpointed_df = self._folder.store(df)
        if previous_folder:
            previous_folder.discard()
        return checkpointed_df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage so downstream steps reuse it without recomputation."""
    folder = ScratchFolder(df.sparkSession, label)
    _scoped_folders.get([]).append(folder)
    return folder.store(df)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete all tables created by `materialize` within the block."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the given output folder, or a temporary one for callers that only need the rows."""
    return str(folder) if folder else ScratchFolder(spark, "output").path

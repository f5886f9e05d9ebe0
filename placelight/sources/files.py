"""File system helpers for HDFS, object stores and local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Sibling folder that holds backups of a replaced table.
REPLACED_FOLDER = "_replaced"

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, _PATH_CLASS)(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder or glob pattern."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isFile(jvm_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    resolved_paths = (hadoop_path(spark, raw_path) for raw_path in (path, other_path))
    first, second = (
        file_system.makeQualified(jvm_path) for file_system, jvm_path in resolved_paths
    )
    return first.equals(second)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder that replaces ``path`` if the block succeeds.

    ``path`` is unchanged while the block runs and after any failure. Its previous contents are
    backed up under `REPLACED_FOLDER`, for rollback or cleanup by the storage retention policy.
    """
    file_system, target_path = hadoop_path(spark, path)
    parent = file_system.makeQualified(target_path).getParent().toString()
    unique_name = f"{target_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    _, staging_path = hadoop_path(spark, join_path(parent, f"_staged-{unique_name}"))
    _, backup_path = hadoop_path(spark, join_path(parent, REPLACED_FOLDER, unique_name))

    def move(source, destination) -> None:
        if not file_system.rename(source, destination):
            raise OSError(
                f"Could not move {source.toString()} to {destination.toString()}"
            )

    try:
        yield staging_path.toString()
        if file_system.exists(target_path):
            file_system.mkdirs(backup_path.getParent())
            move(target_path, backup_path)
        move(staging_path, target_path)
    except BaseException:
        if file_system.exists(backup_path) and not file_system.exists(target_path):
            move(backup_path, target_path)
        file_system.delete(staging_path, True)
        raise

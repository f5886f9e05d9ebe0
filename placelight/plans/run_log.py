"""A log of a job's completed stages, used to resume an interrupted run."""

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

from placelight.sources import files

_FINISHED = "_FINISHED"
_RUN_NAME = re.compile(
    r"(?P<number>\d{6})-(?P<signature>[0-9a-f]{16})-(?P<id>[0-9a-f]{32})"
)


class RunLog:
    """Tracks each run in a folder, with a marker file holding each completed stage's output path.

    Opening the log resumes the latest run if it is incomplete and has the same parameters.
    Otherwise a new run starts with no completed stages. A stage is recorded only after its
    write completes, so a table left partially written by a crash is never reused.

    Attributes:
        run_id: A UUID generated when a run starts and reused across all of its attempts.
    """

    def __init__(
        self, spark: SparkSession, log_dir: str, parameters: str, resume: bool = True
    ):
        self._spark = spark
        signature = hashlib.sha256(parameters.encode()).hexdigest()[:16]
        runs = [
            run
            for run in map(_RUN_NAME.fullmatch, files.list_names(spark, log_dir))
            if run
        ]
        if resume and runs and runs[-1]["signature"] == signature:
            self.run_id = uuid.UUID(runs[-1]["id"])
            self._folder = files.join_path(log_dir, runs[-1].string)
            if not self._has(_FINISHED):
                return
        run_number = int(runs[-1]["number"]) + 1 if runs else 1
        self.run_id = uuid.uuid4()
        self._folder = files.join_path(
            log_dir, f"{run_number:06d}-{signature}-{self.run_id.hex}"
        )
        files.create_text(spark, self._entry("parameters.txt"), parameters)

    def stage_path(self, stage: str) -> str | None:
        """Return a stage's output path, or None if it is incomplete or its output is missing."""
        attempts = files.list_names(self._spark, self._entry(stage))
        if not attempts:
            return None
        path = files.read_text(
            self._spark, files.join_path(self._entry(stage), attempts[-1])
        )
        return path if path and files.exists(self._spark, path) else None

    def record(self, stage: str, path: str) -> None:
        """Record that a stage has been fully written to ``path``."""
        attempt = len(files.list_names(self._spark, self._entry(stage)))
        files.create_text(
            self._spark, files.join_path(self._entry(stage), f"{attempt:04d}"), path
        )

    def finish(self) -> None:
        """Mark the run as complete, so that the next one starts from scratch."""
        files.create_text(self._spark, self._entry(_FINISHED))

    def _entry(self, name: str) -> str:
        return files.join_path(self._folder, name)

    def _has(self, name: str) -> bool:
        return files.exists(self._spark, self._entry(name))

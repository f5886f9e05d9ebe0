"""Named intermediate results that can be created, updated and dropped like warehouse tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from placelight.sources.scratch import ScratchFolder


class StageStore:
    """Registry of a run's stages, each materialized as Parquet or kept as a lazy query plan.

    Spark cannot overwrite files it is reading, so each update of a materialized stage writes to a
    new folder. Old folders are retained until the stage is dropped, as lazy stages may read them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._frames: dict[str, DataFrame] = {}
        self._stored: dict[str, bool] = {}
        self._folders: dict[str, list[ScratchFolder]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def path(self, name: str) -> str:
        """Return the path to the current version of a materialized stage."""
        return self._folders[name][-1].path

    def create(self, name: str, df: DataFrame, *, stored: bool = True) -> DataFrame:
        """Create or replace a stage and return its DataFrame."""
        if stored:
            folder = ScratchFolder(self._spark, name)
            df = folder.store(df)
            self._folders.setdefault(name, []).append(folder)
        self._frames[name] = df
        self._stored[name] = stored
        return df

    def create_as(self, name: str, query: str, *, stored: bool = True) -> DataFrame:
        """Create a stage from a SELECT statement that references other stages as ``{stage}``."""
        return self.create(name, self._spark.sql(query, **self._frames), stored=stored)

    def update(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace a stage with the result of ``transform``, leaving it unchanged on failure."""
        return self.create(name, transform(self[name]), stored=self._stored[name])

    def set_column(self, name: str, column: str, value: Column) -> DataFrame:
        """Add or replace one column of a stage."""
        return self.update(name, lambda df: df.withColumn(column, value))

    def drop(self, name: str) -> None:
        """Drop a stage and delete its folders. No-op if the stage does not exist."""
        self._frames.pop(name, None)
        self._stored.pop(name, None)
        for folder in self._folders.pop(name, []):
            folder.discard()

    def drop_all(self) -> None:
        """Drop every stage."""
        for name in list(self._frames):
            self.drop(name)

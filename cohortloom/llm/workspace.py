"""Temporary tables scoped to the lifetime of an operator."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.scratch import materialize, new_scratch_location

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each write's shuffle files on commit instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory for the lifetime of the application."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


class Workspace:
    """A temporary directory in the shared scratch directory, deleted with its tables when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_location(spark)
        self._tables = 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.delete()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table, which truncates the lineage and survives executor loss."""
        self._tables += 1
        path = str(self._folder / f"table-{self._tables}")
        with releasing_shuffles(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

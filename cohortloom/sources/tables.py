"""Input table sources: a directory of files, a Spark catalog or a JDBC database."""

from __future__ import annotations

import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortloom.concurrency import map_concurrently
from cohortloom.sources.formats import read_validated, require_columns, require_format
from cohortloom.sources.locations import Location
from cohortloom.sources.schemas import SCHEMAS

# Partition columns for JDBC reads, in order of preference. A single patient may have too many facts for one task.
JDBC_PARTITION_COLUMNS = ("encounter_num", "patient_num", "person_id", "patient_id")


class Tables(ABC):
    """Input tables accessed by name, e.g. ``tables["index_visit"]``, and read with their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.open(name, SCHEMAS[name])
        return self._opened[name]

    def require(self, names: Iterable[str]) -> list[DataFrame]:
        """Open the tables eagerly so that a job fails fast on a missing table or column."""
        return map_concurrently(self.spark, self.__getitem__, names)

    @abstractmethod
    def open(self, name: str, schema: StructType) -> DataFrame:
        """Return the table with exactly the columns in ``schema``, all of which are required."""

    @abstractmethod
    def state(self, names: Iterable[str]) -> str:
        """Return a fingerprint of the tables' contents. Cached results are reused only while it is unchanged."""


class FolderTables(Tables):
    """Tables in one folder, each a file or a folder of files named like ``index_visit.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        file_format: str = "parquet",
    ):
        require_format(file_format)
        super().__init__(spark)
        self.folder = Location(spark, folder)
        self.file_format = file_format

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.{self.file_format}"

    def open(self, name: str, schema: StructType) -> DataFrame:
        return read_validated(
            self.spark, str(self.location(name)), schema, self.file_format
        )

    def state(self, names: Iterable[str]) -> str:
        return ";".join(
            f"{location}={location.signature()}"
            for location in map(self.location, names)
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream a table's Parquet files, oldest first. As with batch reads, a missing column raises an error."""
        location = self.location(name)
        try:
            self.open(name, SCHEMAS[name])
        except AnalysisException as error:
            # There is no schema to validate until the first file arrives.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        path = location if location.is_folder() else self.folder / f"{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark silently skips files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(str(path))


class LiveTables(Tables):
    """Tables whose changes cannot be detected automatically.

    ``snapshot`` identifies the data version, e.g. the date of the last load. Runs with the same snapshot
    share cached results; without a snapshot, nothing is reused between runs.
    """

    def __init__(self, spark: SparkSession, snapshot: str | None):
        super().__init__(spark)
        self.snapshot = snapshot or uuid.uuid4().hex

    @abstractmethod
    def _load(self, name: str) -> DataFrame:
        """Load the table with its source schema."""

    def open(self, name: str, schema: StructType) -> DataFrame:
        df = self._load(name)
        require_columns(df.columns, schema.names, name)
        return df.select(
            *(
                col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )

    def state(self, names: Iterable[str]) -> str:
        return self.snapshot


class CatalogTables(LiveTables):
    """Tables and views of one database in the Spark catalog."""

    def __init__(self, spark: SparkSession, database: str, snapshot: str | None = None):
        super().__init__(spark, snapshot)
        self.database = database

    def names(self) -> list[str]:
        """List the database's tables and views that have a declared schema."""
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.database)
            if table.name in SCHEMAS
        )

    def _load(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


class JdbcTables(LiveTables):
    """Tables in one database schema, read over JDBC. Patient data is split into ``partitions`` ID ranges."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
        partitions: int = 64,
        snapshot: str | None = None,
    ):
        super().__init__(spark, snapshot)
        self.url = url
        self.schema = schema
        self.properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(properties or {}),
        }
        self.partitions = partitions

    def _load(self, name: str) -> DataFrame:
        table = f"{self.schema}.{name}"
        partition_options = {}
        if key := next(
            (key for key in JDBC_PARTITION_COLUMNS if key in SCHEMAS[name].names), None
        ):
            bounds_query = f"(SELECT MIN({key}) AS low_id, MAX({key}) AS high_id FROM {table}) bounds"
            min_id, max_id = self.spark.read.jdbc(
                self.url, bounds_query, properties=self.properties
            ).first()
            if min_id is not None:
                partition_options = dict(
                    column=key,
                    lowerBound=int(min_id),
                    upperBound=int(max_id),
                    numPartitions=self.partitions,
                )
        return self.spark.read.jdbc(
            self.url, table, properties=self.properties, **partition_options
        )


Source = str | os.PathLike | Tables


def open_tables(
    spark: SparkSession, source: Source, file_format: str = "parquet"
) -> Tables:
    """Return the tables for ``source``, which is a directory path or an existing ``Tables`` instance."""
    return (
        source
        if isinstance(source, Tables)
        else FolderTables(spark, source, file_format)
    )

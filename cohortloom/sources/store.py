"""Job output storage that detects and reuses completed tables."""

from __future__ import annotations

import hashlib
import json
import logging
import os
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.concurrency import map_concurrently
from cohortloom.sources.formats import (
    read_files,
    require_format,
    write_encoded,
    write_files,
)
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import new_scratch_location

log = logging.getLogger(__name__)

Output = str | os.PathLike | None

MARKER_FILE = "_COHORTLOOM"


class Store:
    """Named tables in an output folder, which defaults to scratch storage deleted when the application exits.

    ``inputs`` is the cache key and describes everything the tables depend on. A table is complete only if it was
    fully written for the same inputs, so a rerun reuses valid tables and recomputes the rest.
    Because tables are overwritten, the folder must be new, empty or the output folder of a previous job.
    """

    def __init__(self, spark: SparkSession, folder: Output = None, inputs: str = ""):
        self.spark = spark
        self.folder = (
            _claim_folder(Location(spark, folder))
            if folder
            else new_scratch_location(spark)
        )
        self._inputs = hashlib.sha256(inputs.encode()).hexdigest()[:16]
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored table."""
        require_format(file_format)
        log.info("writing %s", self.path(name))
        write_files(df, self.path(name), file_format, partition_by)
        self._marker(name).create_text(df.schema.json())
        return self._open(name, df.schema, file_format, partition_by)

    def write_encoded(
        self, name: str, encoded_files: DataFrame, schema: StructType
    ) -> None:
        """Overwrite the table ``name`` with Parquet files already encoded on the executors."""
        log.info("writing %s", self.path(name))
        write_encoded(encoded_files, self.path(name))
        self._marker(name).create_text(schema.json())
        self._tables.pop(name, None)

    def write_all(
        self, subfolder: str, dfs: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently under ``subfolder`` and return the stored tables by name."""
        tables = map_concurrently(
            self.spark,
            lambda name: self.write(f"{subfolder}/{name}", dfs[name], file_format),
            dfs,
        )
        return dict(zip(dfs, tables))

    def keep(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the Parquet table ``name``, building and writing it only if it is not already complete.

        Threads requesting the same table block while another thread builds it.
        """
        with self._locks.setdefault(name, threading.Lock()):
            if name in self._tables:
                return self._tables[name]
            marker = self._marker(name)
            if not marker.exists():
                return self.write(name, build(), partition_by=partition_by)
            log.info("reusing %s", self.path(name))
            return self._open(
                name,
                StructType.fromJson(json.loads(marker.read_text())),
                "parquet",
                partition_by,
            )

    def is_open(self, name: str) -> bool:
        """Return whether this job has already written or reused the table ``name``."""
        return name in self._tables

    def _marker(self, name: str) -> Location:
        """Return the location of the table's completion marker, which is written last.

        The marker stores the schema, which cannot be inferred from an empty table.
        """
        return self.folder / f"{name}/_FINISHED-{self._inputs}"

    def _open(
        self,
        name: str,
        schema: StructType,
        file_format: str,
        partition_by: Sequence[str],
    ) -> DataFrame:
        table = read_files(self.spark, self.path(name), schema, file_format)
        self._tables[name] = table.select(*schema.names) if partition_by else table
        return self._tables[name]


def _claim_folder(folder: Location) -> Location:
    entries = folder.names()
    if not entries:
        (folder / MARKER_FILE).touch()
    elif MARKER_FILE not in entries:
        raise FileExistsError(
            f"{folder} holds files that no job wrote; choose a new or empty output folder"
        )
    return folder

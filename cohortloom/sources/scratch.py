"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.locations import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.RLock()
_scratch_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return Location(spark, folder)
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
            )
        temp_folder = (
            Location(spark, Path(tempfile.gettempdir()).as_uri())
            / f"cohortloom-{uuid.uuid4().hex}"
        )
        temp_folder.create_until_exit()
        sc.setCheckpointDir(str(temp_folder))
        return temp_folder


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_folders:
            folder = get_shared_folder(spark) / f"cohortloom-scratch-{uuid.uuid4().hex}"
            folder.create_until_exit()
            _scratch_folders[app_id] = str(folder)
        return Location(spark, _scratch_folders[app_id]) / uuid.uuid4().hex


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss and gives Spark accurate size statistics.
    """
    path = str(new_scratch_location(frame.sparkSession))
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def materialized(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialize``, but the table is deleted when the ``with`` block exits."""
    location = new_scratch_location(frame.sparkSession)
    try:
        frame.write.parquet(str(location), partitionBy=list(partition_by) or None)
        yield frame.sparkSession.read.schema(frame.schema).parquet(str(location))
    finally:
        location.delete()

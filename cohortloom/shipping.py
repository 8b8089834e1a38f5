"""Distribute the package to the executors so that tasks can import it regardless of where it is installed."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib import resources

from pyspark.sql import SparkSession

from cohortloom.sources.scratch import new_scratch_location

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's Python files into the shared folder and call ``addPyFile``, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_app_ids:
            archive = new_scratch_location(spark) / f"{__package__}-tasks.zip"
            archive.create_bytes(_zip_package())
            sc.addPyFile(archive.uri())
            _shipped_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()

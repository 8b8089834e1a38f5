"""Read and write raw binary files on any file system using Spark's built-in data sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from cohortloom.concurrency import map_concurrently
from cohortloom.llm.workspace import releasing_shuffles
from cohortloom.sources.locations import Location

# File system calls are network-bound rather than CPU-bound, so run many concurrently.
FILE_THREADS = 64


def write_records(
    records_df: DataFrame, path: str, terminator: bytes
) -> list[Location]:
    """Write the binary column ``record`` to the new directory ``path`` and return the files in partition order.

    Each partition becomes one file, with the ASCII ``terminator`` after every record. The text sink passes bytes
    through unchanged, so Spark handles the commit and a failed or retried task leaves no partial output.
    """
    lines_df = records_df.select(col("record").cast("string"))
    with releasing_shuffles(records_df.sparkSession):
        lines_df.write.option("maxRecordsPerFile", 0).text(
            path, compression="none", lineSep=terminator.decode("ascii")
        )
    output_dir = Location(records_df.sparkSession, path)
    part_files = [name for name in output_dir.names() if name.startswith("part-")]
    return [
        output_dir / name
        for name in sorted(part_files, key=lambda name: int(name.split("-")[1]))
    ]


def rename_files(target_dir: Location, new_names: Mapping[Location, str]) -> None:
    """Move each file to its new name in ``target_dir``."""
    map_concurrently(
        target_dir.spark,
        lambda file: file.rename(target_dir / new_names[file]),
        new_names,
        FILE_THREADS,
    )


def read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the ``name`` and ``content`` of matching files in ``path``. Tasks load each file fully into memory."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    return files_df.select(substring_index("path", "/", -1).alias("name"), "content")

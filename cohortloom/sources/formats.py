"""Parquet and CSV I/O with explicit schemas and column validation."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from cohortloom.concurrency import map_concurrently
from cohortloom.sources.locations import Location

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "csv")
# Magic bytes at the end of every Parquet file.
PARQUET_MAGIC = "PAR1"

# RFC 4180 quoting. Whitespace is preserved because codes and units are matched exactly.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A null sentinel absent from the data lets the reader distinguish an empty field (null) from a quoted empty string.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "nullValue": "\uffff",
    "mode": "FAILFAST",
    "enforceSchema": False,
}
# Whether quoted fields contain newlines, which makes files non-splittable. If unset, detected by scanning the input.
CSV_MULTILINE_SETTING = "spark.cohortloom.csvFieldsHoldLineEnds"
# Matches zero or more complete fields followed by a quoted field that is unclosed at the end of the line.
CSV_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]|"")*+\z'


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` if a required column is missing. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name.lower() not in available]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def require_format(file_format: str) -> None:
    """Raise ``ValueError`` if the file format is not supported."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format must be one of {', '.join(FILE_FORMATS)}, not {file_format!r}"
        )


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read job output written with ``schema``. CSV files are not split, as the output already has many part files."""
    return _build_reader(spark, file_format, line_ends=True).schema(schema).load(path)


def read_validated(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the columns in ``schema``, allowing any column order and ignoring extra columns.

    Spark would fill missing columns with nulls, so the Parquet footer or CSV header is validated first.
    """
    multiline = file_format == "csv" and _has_multiline_fields(spark, path)
    actual_columns = _build_reader(spark, file_format, multiline).load(path).columns
    require_columns(actual_columns, schema.names, path)
    if file_format == "parquet":
        return read_files(spark, path, schema)
    fields_by_name = {field.name: field for field in schema}
    file_schema = StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in actual_columns
        ]
    )
    return (
        _build_reader(spark, file_format, multiline)
        .schema(file_schema)
        .load(path)
        .select(*schema.names)
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``path``, overwriting any existing table."""
    options = CSV_DIALECT if file_format == "csv" else {}
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.save(
        path,
        file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        **options,
    )


def write_encoded(encoded_files: DataFrame, path: str) -> None:
    """Like ``write_files``, but each row's binary ``content`` is a Parquet file without its trailing ``PARQUET_MAGIC``.

    The text sink passes bytes through unchanged, so Spark commits the files and failed tasks leave no partial output.
    """
    writer = (
        encoded_files.select(col("content").cast("string"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
    )
    writer.text(path, compression="none", lineSep=PARQUET_MAGIC)
    folder = Location(encoded_files.sparkSession, path)
    parts = [
        name.removesuffix(".txt") for name in folder.names() if name.startswith("part-")
    ]
    map_concurrently(
        folder.spark,
        lambda part: (folder / f"{part}.txt").rename(folder / f"{part}.parquet"),
        parts,
    )


def _build_reader(
    spark: SparkSession, file_format: str, line_ends: bool
) -> DataFrameReader:
    reader = spark.read.format(file_format)
    return (
        reader.options(**CSV_READ_OPTIONS, multiLine=line_ends)
        if file_format == "csv"
        else reader
    )


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted CSV field spans multiple lines.

    The scan splits files across tasks. If it finds no multiline fields, the subsequent read can do so too.
    """
    if configured_value := spark.conf.get(CSV_MULTILINE_SETTING, None):
        return configured_value.lower() == "true"
    if (
        spark.read.text(path)
        .filter(
            col("value").contains('"') & col("value").rlike(CSV_UNCLOSED_QUOTE_PATTERN)
        )
        .isEmpty()
    ):
        return False
    log.warning(
        "%s has line ends inside quoted fields, so each of its files is read by a single task",
        path,
    )
    return True

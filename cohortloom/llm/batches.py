"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.arrays import run_starts
from cohortloom.shipping import ship_package

Columns = Mapping[str, object]

# Spark's default batch size suits short rows; with whole documents a batch would use most of a worker's memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024
# Intermediate arrays are many times larger than their slice and should still fit in the CPU caches.
SLICE_BYTES = 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    ship_package(spark)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield mappings of output column names to arrays or lists."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices with about ``slice_bytes`` of text. A row is never split, even if it is larger."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    group_column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but each slice contains complete, contiguous groups. The caller must limit the group size.

    This is cheaper than ``applyInArrow`` because each call processes many small groups.
    """
    sorted_df = df.repartition(group_column).sortWithinPartitions(group_column)
    return map_partitions(
        sorted_df,
        lambda batches: map(
            func,
            _align_batches_to_groups(slice_batches(batches, slice_bytes), group_column),
        ),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices based on the size of their string and binary values."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            run_starts((np.cumsum(row_sizes) - row_sizes) // slice_bytes)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], group_column: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(run_starts(batch[group_column].to_numpy()))[
            -1
        ]
        if (
            last_group_start
            or buffer
            and buffer[-1][group_column][0] != batch[group_column][0]
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)

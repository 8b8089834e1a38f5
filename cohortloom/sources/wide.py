"""Write wide tables with one column per feature.

Cells are shuffled only in sparse form. Each task densifies its own rows, and Spark's writer commits the table.
Above a few hundred columns, the tasks also encode the Parquet files themselves, column by column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cohortloom.operators.reshape import FeatureColumn, sparse_rows
from cohortloom.operators.sizing import task_count
from cohortloom.shipping import ship_package
from cohortloom.sources.formats import PARQUET_MAGIC
from cohortloom.sources.scratch import materialize
from cohortloom.sources.store import Store

# Spark and most other readers cannot handle tables much wider than this.
GROUP_COLUMNS = 10_000
VALUES_PER_BATCH = 4_000_000
# Spark encodes Parquet row by row, and the cost per value grows with the number of columns.
ROW_WISE_COLUMNS = 200
# Each task buffers one row group and one encoded file at a time. The file footer grows with the number of row groups.
VALUES_PER_ROW_GROUP = 24_000_000
ROW_GROUPS_PER_FILE = 16
FILE_BYTES = 16 * 1024 * 1024


def write_wide(
    store: Store,
    name: str,
    cells: DataFrame,
    rows: DataFrame,
    key: str,
    columns: Sequence[FeatureColumn],
    file_format: str = "parquet",
    group_columns: int = GROUP_COLUMNS,
    in_runs: bool = False,
) -> None:
    """Write ``rows`` (one row per key) with ``cells`` pivoted into the feature ``columns``.

    With more than ``group_columns`` features, the output is split into tables named like ``<name>-2-of-3``. Each has
    all rows and columns of ``rows`` plus a subset of the features. See ``sparse_rows`` for ``in_runs``.
    """
    # Set the partition count explicitly because the size of the sparse rows understates the cost of densifying them.
    num_partitions = task_count(cells)
    features = [column.feature for column in columns]
    sparse = sparse_rows(cells, rows, key, features, in_runs).repartition(
        num_partitions, key
    )
    offsets = range(0, len(columns), group_columns)
    encode_with_arrow = (
        file_format == "parquet"
        and len(columns) > ROW_WISE_COLUMNS
        and not rows.isEmpty()
    )

    def write_column_group(table_name: str, offset: int) -> None:
        group = columns[offset : offset + group_columns]
        if encode_with_arrow:
            store.write_encoded(
                table_name,
                _encoded(sparse, group, offset),
                _build_wide_schema(sparse, group),
            )
        else:
            store.write(table_name, _widened(sparse, group, offset), file_format)

    if len(offsets) <= 1:
        write_column_group(name, 0)
        return
    sparse = materialize(sparse)
    for group_number, offset in enumerate(offsets, start=1):
        write_column_group(f"{name}-{group_number}-of-{len(offsets)}", offset)


def _build_wide_schema(
    sparse: DataFrame, columns: Sequence[FeatureColumn]
) -> StructType:
    feature_fields = (
        StructField(column.name, column.data_type, nullable=column.fill is None)
        for column in columns
    )
    return StructType(
        [*sparse.drop("positions", "values").schema.toNullable(), *feature_fields]
    )


def _widened(
    sparse: DataFrame, columns: Sequence[FeatureColumn], first_position: int
) -> DataFrame:
    ship_package(sparse.sparkSession)
    schema = _build_wide_schema(sparse, columns)
    fills = [column.fill for column in columns]
    return sparse.mapInArrow(
        partial(
            _densify_batches,
            to_arrow_schema(schema),
            fills,
            first_position,
            VALUES_PER_BATCH,
        ),
        schema,
    )


def _encoded(
    sparse: DataFrame, columns: Sequence[FeatureColumn], first_position: int
) -> DataFrame:
    """Encode the densified rows as Parquet files. Empty partitions emit one too, as a zero-byte file is invalid."""
    ship_package(sparse.sparkSession)
    schema = to_arrow_schema(_build_wide_schema(sparse, columns))
    fills = [column.fill for column in columns]
    densify = partial(
        _densify_batches, schema, fills, first_position, VALUES_PER_ROW_GROUP
    )
    max_row_groups = ROW_GROUPS_PER_FILE
    return sparse.mapInArrow(
        lambda batches: _encode_parquet(schema, max_row_groups, densify(batches)),
        "content binary",
    )


def _encode_parquet(
    schema: pa.Schema, max_row_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    while True:
        sink, num_row_groups = pa.BufferOutputStream(), 0
        # Compressing long runs of fill values is faster than dictionary-encoding them.
        with pq.ParquetWriter(
            sink, schema, compression="zstd", use_dictionary=False, store_schema=False
        ) as writer:
            while (
                batch is not None
                and num_row_groups < max_row_groups
                and sink.tell() < FILE_BYTES
            ):
                writer.write_batch(batch)
                del batch
                batch, num_row_groups = next(batches, None), num_row_groups + 1
        yield pa.record_batch(
            {"content": [sink.getvalue()[: -len(PARQUET_MAGIC)].to_pybytes()]}
        )
        if batch is None:
            return


def _densify_batches(
    schema: pa.Schema,
    fills: Sequence[float | None],
    first_position: int,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_base_columns = len(schema) - len(fills)
    rows_per_batch = size // len(schema) + 1
    dtypes = [
        np.dtype(data_type.to_pandas_dtype())
        for data_type in schema.types[num_base_columns:]
    ]
    for batch in _split_batches_evenly(batches, rows_per_batch):
        positions = batch["positions"].flatten().to_numpy()
        order = np.argsort(positions)
        row_indices = batch["positions"].value_parent_indices().to_numpy()[order]
        values = batch["values"].flatten().to_numpy()[order]
        column_offsets = np.searchsorted(
            positions[order], first_position + np.arange(len(fills) + 1)
        )
        arrays = batch.columns[:num_base_columns]
        for start, end, fill, dtype in zip(
            column_offsets, column_offsets[1:], fills, dtypes
        ):
            column = np.full(batch.num_rows, fill or 0, dtype)
            column[row_indices[start:end]] = values[start:end]
            null_mask = (
                None
                if fill is not None
                else np.bincount(row_indices[start:end], minlength=batch.num_rows) == 0
            )
            arrays.append(pa.array(column, mask=null_mask))
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _split_batches_evenly(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        slice_size = math.ceil(len(batch) / math.ceil(len(batch) / max_rows))
        yield from (
            batch.slice(offset, slice_size)
            for offset in range(0, len(batch), slice_size)
        )

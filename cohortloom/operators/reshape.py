"""Conversions between long and wide feature tables.

Features are stored in long format, as (key, block, feature, value) cells with at most one cell per key and feature.
They are converted to columns or vectors only as a final step, for model input or export.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    sequence,
    struct,
    to_json,
    unwrap_udt,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from cohortloom.operators.sets import stack_values
from cohortloom.shipping import ship_package
from cohortloom.sources.literals import literal_table


class Feature(NamedTuple):
    """A feature, identified by its name within a block."""

    block: str
    name: str


class FeatureColumn(NamedTuple):
    """A feature column in a wide table; ``fill`` is the default value for rows with no cell."""

    name: str
    feature: Feature
    data_type: DataType
    fill: float | None


def to_cells(
    df: DataFrame, key: str, block: str, feature: Column | str, value: str | None = None
) -> DataFrame:
    """Convert each row of ``df`` to a cell. If ``value`` is omitted, the cells are indicators set to 1.0."""
    return df.select(
        key,
        lit(block).alias("block"),
        (col(feature) if isinstance(feature, str) else feature).alias("feature"),
        (col(value) if value else lit(1.0)).alias("value"),
    )


def columns_to_cells(
    df: DataFrame, key: str, block: str, columns: Iterable[str]
) -> DataFrame:
    """Unpivot the numeric ``columns`` into one cell per non-null value."""
    unpivoted = df.select(
        key,
        stack_values(
            {name: col(name).cast("double") for name in columns}, "feature", "value"
        ),
    )
    return to_cells(
        unpivoted.filter(col("value").isNotNull()), key, block, "feature", "value"
    )


def one_hot_cells(
    df: DataFrame, key: str, block: str, columns: Iterable[str], without: str
) -> DataFrame:
    """One-hot encode ``columns`` as cells named ``<column>_<value>``, skipping nulls and the ``without`` category."""
    unpivoted = df.select(
        key, stack_values({name: col(name) for name in columns}, "column", "category")
    )
    return to_cells(
        unpivoted.filter(col("category") != without),
        key,
        block,
        concat_ws("_", "column", "category"),
    )


def list_features(cells: DataFrame) -> list[Feature]:
    """Collect the distinct features in sorted order. The result size is bounded by the number of distinct codes."""
    return sorted(
        Feature(*row) for row in cells.select("block", "feature").distinct().collect()
    )


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique for Spark by adding a numeric suffix to empty or case-insensitive duplicate names."""
    seen = {"", *(name.casefold() for name in taken)}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name}#{suffix}"
        seen.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names


def pivot_cells(
    cells: DataFrame, base_df: DataFrame, key: str, columns: Sequence[FeatureColumn]
) -> DataFrame:
    """Pivot ``cells`` into the given feature columns and join them to ``base_df``, which has one row per key."""
    if not columns:
        return base_df
    indexed = _index_cells(cells, key, [column.feature for column in columns])
    # Spark's built-in pivot would first aggregate with one group per cell.
    agg_exprs = (
        F.max(when(col("position") == i, col("value"))).alias(str(i))
        for i in range(len(columns))
    )
    # Repartition first to keep the wide aggregation buffers out of the shuffle.
    wide_df = indexed.repartition(key).groupBy(key).agg(*agg_exprs)
    fill_exprs = (
        f"CAST(coalesce(`{position}`, {'NULL' if column.fill is None else column.fill}) "
        f"AS {column.data_type.simpleString()})"
        for position, column in enumerate(columns)
    )
    joined = base_df.join(wide_df, key, "left").selectExpr(
        *base_df.columns, *fill_exprs
    )
    return joined.toDF(*base_df.columns, *(column.name for column in columns))


def sparse_rows(
    cells: DataFrame,
    base_df: DataFrame,
    key: str,
    features: Sequence[Feature],
    in_runs: bool = False,
) -> DataFrame:
    """Add the array columns ``positions`` (ascending indices into ``features``) and ``values`` to ``base_df``.

    With ``in_runs``, consecutive cells of a key are combined into one row before the shuffle. The result does not
    depend on cell order, but this only improves performance if most of a key's cells are contiguous.
    """
    ship_package(cells.sparkSession)
    indexed = _index_cells(cells, key, features).filter(col(key).isNotNull())
    array_df = indexed.select(
        key, array("position").alias("positions"), array("value").alias("values")
    )
    schema = array_df.schema.toNullable()
    partials, merge_fn = (
        (indexed.mapInArrow(_collect_sparse_rows, schema), _merge_partial_rows)
        if in_runs
        else (indexed, _collect_sparse_rows)
    )
    joined = base_df.join(
        partials.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(merge_fn, schema),
        key,
        "left",
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("positions", "values")
    )
    return joined.select(*base_df.columns, *array_cols)


def sparse_vectors(
    cells: DataFrame,
    base_df: DataFrame,
    key: str,
    features: Sequence[Feature],
    name: str,
) -> DataFrame:
    """Add ``features`` to ``base_df`` as a single sparse vector column, without creating a column per feature."""
    return with_vector(
        sparse_rows(cells, base_df, key, features), len(features), name
    ).select(*base_df.columns, name)


def with_vector(sparse_df: DataFrame, size: int, name: str) -> DataFrame:
    """Add a sparse vector column built from the ``positions`` and ``values`` columns."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        col("positions").alias("indices"),
        "values",
    )
    # A JSON round trip is the only built-in way to create a sparse vector from columns, and it stays inside the JVM.
    vector = from_json(
        to_json(struct(fields.alias(name))),
        StructType([StructField(name, VectorUDT())]),
    )
    return sparse_df.withColumn(name, vector[name])


def with_vector_entries(df: DataFrame, size: int, name: str) -> DataFrame:
    """Unpack a sparse or dense vector column into ``positions`` and ``values`` columns."""
    vector = unwrap_udt(col(name))
    positions = coalesce(vector["indices"], sequence(lit(0), lit(size - 1)))
    return df.withColumns({"positions": positions, "values": vector["values"]})


def _collect_sparse_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of indexed cells with the same key. A batch's last run may continue into the next batch."""
    cells = None
    for batch in filter(len, batches):
        cells = batch if cells is None else pa.concat_batches([cells, batch])
        keys = cells[0].to_numpy(zero_copy_only=False)
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield _build_sparse_batch(cells, group_starts)
        cells = cells.slice(group_starts[-1])
    if cells is not None:
        yield _build_sparse_batch(cells, np.array([0, len(cells)]))


def _merge_partial_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive partial rows from ``_collect_sparse_rows`` that share a key."""

    def explode_to_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, positions, values = batch.columns
        columns = [
            keys.take(positions.value_parent_indices()),
            positions.flatten(),
            values.flatten(),
        ]
        return pa.record_batch(
            columns, names=[batch.schema.names[0], "position", "value"]
        )

    return _collect_sparse_rows(map(explode_to_cells, batches))


def _build_sparse_batch(cells: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort((group_ids << 32) + cells["position"].to_numpy()[: offsets[-1]])
    arrays = (
        pa.ListArray.from_arrays(offsets.astype(np.int32), column.take(order))
        for column in cells.columns[1:]
    )
    return pa.record_batch(
        [cells[0].take(offsets[:-1]), *arrays],
        names=[cells.schema.names[0], "positions", "values"],
    )


def _index_cells(cells: DataFrame, key: str, features: Sequence[Feature]) -> DataFrame:
    positions = [(*feature, position) for position, feature in enumerate(features)]
    feature_index = literal_table(
        cells.sparkSession, positions, "block string, feature string, position int"
    )
    return cells.join(broadcast(feature_index), ["block", "feature"]).select(
        key, "position", "value"
    )

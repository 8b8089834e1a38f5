"""Exact medians, quantiles and modes for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    sort_array,
    struct,
    when,
)

from cohortloom.operators.running import running_totals
from cohortloom.operators.sizing import PIECES, HotKeySource, find_hot_keys, is_small
from cohortloom.shipping import ship_package


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    hot: HotKeySource | None = None,
) -> DataFrame:
    """Return one row per group with a non-null value, and one linearly interpolated column per named quantile.

    Regular groups are sorted after a single shuffle. Hot groups are never collected in one task: their values are
    counted and ranked across many tasks, and only the values at the target ranks are combined. Hot keys are detected
    from the data, unless ``hot`` supplies them for some or all of the ``keys``.
    """
    values = df.select(*keys, value).filter(col(value).isNotNull())
    if is_small(values):
        return _quantiles_by_lists(values, keys, value, quantiles)
    hot_keys = hot() if hot else find_hot_keys(values, keys)
    if hot_keys.size == 0:
        return _quantiles_by_sorting(values, keys, value, quantiles)
    if not hot_keys.is_complete:
        return _quantiles_by_ranking(values, keys, value, quantiles)
    marked = hot_keys.mark(values)
    is_hot = col(PIECES).isNotNull()
    regular_quantiles = _quantiles_by_sorting(
        marked.filter(~is_hot), keys, value, quantiles
    )
    return regular_quantiles.unionByName(
        _quantiles_by_ranking(marked.filter(is_hot), keys, value, quantiles)
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    hot: HotKeySource | None = None,
) -> DataFrame:
    """Return each group's median as column ``name``, averaging the two middle values if the count is even."""
    return exact_quantiles(df, keys, value, {name: 0.5}, hot)


def most_frequent(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return each group's mode, breaking ties by the smallest value, or null if the group has only nulls."""
    counts = df.groupBy(*keys, value).agg(count(value).alias("n"))
    mode_struct = F.min(struct((-col("n")).alias("rarity"), value))
    return counts.groupBy(*keys).agg(mode_struct[value].alias(name))


def _quantiles_by_sorting(
    values: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from sorted partitions. With millions of groups, ``collect_list`` would need two sorts."""
    if not keys:
        return _quantiles_by_lists(values, keys, value, quantiles)
    ship_package(values.sparkSession)
    rows = (
        values.select(*keys, col(value).cast("double"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, value)
    )
    schema = rows.select(*keys, *(col(value).alias(name) for name in quantiles)).schema
    return rows.mapInArrow(
        partial(_run_quantiles, dict(quantiles)), schema.toNullable()
    )


def _run_quantiles(
    quantiles: Mapping[str, float], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row of quantiles per run of equal keys. The last run of a batch may continue into the next batch."""
    rows = None
    for batch in filter(len, batches):
        rows = batch if rows is None else pa.concat_batches([rows, batch])
        key_codes = [
            key.dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in rows.columns[:-1]
        ]
        group_starts = np.flatnonzero(np.append(True, np.diff(key_codes).any(axis=0)))
        yield _quantiles_for_segments(rows, group_starts, quantiles)
        rows = rows.slice(group_starts[-1])
    if rows is not None:
        yield _quantiles_for_segments(rows, np.array([0, len(rows)]), quantiles)


def _quantiles_for_segments(
    rows: pa.RecordBatch, edges: np.ndarray, quantiles: Mapping[str, float]
) -> pa.RecordBatch:
    group_starts = edges[:-1]
    values = rows.columns[-1].to_numpy()
    columns = [key.take(group_starts) for key in rows.columns[:-1]]
    for quantile in quantiles.values():
        position = (np.diff(edges) - 1) * quantile
        lower, upper = (
            values[group_starts + round_fn(position).astype(int)]
            for round_fn in (np.floor, np.ceil)
        )
        weight = position % 1
        with np.errstate(invalid="ignore"):
            columns.append(
                pa.array(
                    np.where(
                        lower == upper, lower, lower * (1 - weight) + upper * weight
                    )
                )
            )
    return pa.record_batch(columns, names=[*rows.schema.names[:-1], *quantiles])


def _quantiles_by_lists(
    values: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    groups = values.groupBy(*keys).agg(sort_array(collect_list(value)).alias("sorted"))

    def value_at(position: Column) -> Column:
        return get("sorted", position.cast("int"))

    quantile_cols = (
        _interpolate_quantile(value_at, F.size("sorted"), q).alias(name)
        for name, q in quantiles.items()
    )
    return groups.select(*keys, *quantile_cols)


def _quantiles_by_ranking(
    values: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    counts = values.groupBy(*keys, value).agg(count("*").alias("n"))
    ranked = running_totals(counts, keys, [value], ["n"])

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_n") > position, col(value)))

    quantile_cols = (
        _interpolate_quantile(value_at, col("total_n"), q).alias(name)
        for name, q in quantiles.items()
    )
    return ranked.groupBy(*keys, "total_n").agg(*quantile_cols).drop("total_n")


def _interpolate_quantile(
    value_at: Callable[[Column], Column], size: Column, quantile: float
) -> Column:
    """Linearly interpolate a quantile of ``size`` values, where ``value_at`` returns the value at a sorted position."""
    position = (size - 1) * quantile
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = position % 1
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)

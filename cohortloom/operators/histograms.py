"""Histograms whose bins start at the minimum value in the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
)

from cohortloom.operators.joins import join_lookup


def fixed_width_histogram(
    df: DataFrame,
    value: Column,
    width: Column | int,
    scale_keys: Sequence[str],
    series_keys: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count patients in bins of integer ``width``, returning ``bin_start`` and ``n_patients``.

    Each ``scale_keys`` group has its own bins, which start at the floor of its minimum and are shared by its
    ``series_keys`` subgroups. ``counts`` adds a count column per named condition. Rows are pre-aggregated by floored
    value, so the window that finds the minimum processes one row per integer instead of one per patient.
    """
    conditions = {"n_patients": lit(True), **(counts or {})}
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*scale_keys, *series_keys, floor(value).alias("number"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    offset_from_min = col("number") - F.min("number").over(
        Window.partitionBy(*scale_keys)
    )
    binned = value_counts.withColumn(
        "bin_start", col("number") - offset_from_min % width
    )
    return binned.groupBy(*scale_keys, *series_keys, "bin_start").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )


def range_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int, count_col: str
) -> DataFrame:
    """Count each group's rows in equal-width bins between its ``low`` and ``high``; the last bin includes ``high``."""
    ranges = df.groupBy(*keys).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    normalized = try_divide(col(value_col) - col("low"), col("high") - col("low"))
    bin_index = least(
        floor(coalesce(normalized, lit(0.0)) * num_bins), lit(num_bins - 1)
    ).cast("int")
    with_ranges = join_lookup(df, ranges, keys)
    return with_ranges.groupBy(*keys, bin_index.alias("bin"), "low", "high").agg(
        count("*").alias(count_col)
    )

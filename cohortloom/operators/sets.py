"""Helpers for unions, key sets, unpivoting and zero-filling reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def keys_in_any(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the distinct values of ``key`` that occur in at least one of the DataFrames."""
    return union_all(df.select(key) for df in dfs).distinct()


def with_membership_flags(
    df: DataFrame, key: str, key_sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a boolean column per named set indicating whether it contains the row's key, using a single join."""
    tagged_df = union_all(
        members_df.select(key, lit(name).alias("set"))
        for name, members_df in key_sets.items()
    )
    flags_df = tagged_df.groupBy(key).agg(
        *(bool_or(col("set") == name).alias(name) for name in key_sets)
    )
    return df.join(flags_df, key, "left").fillna(False, list(key_sets))


def stack_values(
    values: Mapping[object, Column], label_col: str, value_col: str
) -> Column:
    """Unpivot ``values`` into one (label, value) row per entry, so several groupings share one pass over the data."""
    entries = [
        struct(lit(name).alias(label_col), column.alias(value_col))
        for name, column in values.items()
    ]
    return inline(array(*entries))


def fill_missing_counts(counts_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Left join ``counts_df`` onto ``expected_df`` on their shared columns, filling missing counts with zero."""
    join_keys = [name for name in expected_df.columns if name in counts_df.columns]
    return expected_df.join(counts_df, join_keys, "left").fillna(0)

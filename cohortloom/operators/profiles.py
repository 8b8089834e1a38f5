"""Data profiling and summary statistics for tables and columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_samp, when

from cohortloom.operators.order_statistics import exact_quantiles
from cohortloom.operators.sets import stack_values, union_all, fill_missing_counts
from cohortloom.sources.literals import literal_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the given tables.

    Each column is aggregated by value separately. Columnar files are still read only once, each shuffle is one
    column wide, and partial aggregation reduces a skewed value to one row per task before the shuffle.
    """
    column_refs = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]

    def count_values(table: str, column: str) -> DataFrame:
        counts = tables[table].groupBy(col(column).alias("value")).count()
        labels = lit(table).alias("table_name"), lit(column).alias("column_name")
        return counts.select(*labels, col("value").isNull().alias("is_null"), "count")

    values = union_all(count_values(*ref) for ref in column_refs)
    profile = values.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(col("is_null"), col("count"))).alias("n_null"),
        count_if(~col("is_null")).alias("n_distinct"),
    )
    return fill_missing_counts(
        profile,
        literal_table(
            values.sparkSession, column_refs, "table_name string, column_name string"
        ),
    )


def describe(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per group and numeric column."""
    group_keys = [*keys, "column_name"]
    double_cols = {name: col(name).cast("double") for name in columns}
    values = df.select(*keys, stack_values(double_cols, "column_name", "value"))
    stats = values.groupBy(*group_keys).agg(
        count("value").alias("n_values"),
        count_if(col("value").isNull()).alias("n_null"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary = stats.join(
        exact_quantiles(values, group_keys, "value", QUARTILES), group_keys, "left"
    )
    return summary.select(
        *group_keys,
        "n_values",
        "n_null",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )

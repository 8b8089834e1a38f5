"""Running totals and ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from cohortloom.operators.sizing import is_small
from cohortloom.sources.scratch import materialize

# A single-task sort gets slow well before the input reaches the small-input threshold.
SINGLE_SORT_SHARE = 1 / 8

SLICE = "_slice"
PIECE = "_piece"
ONE = "_one"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group for each value column.

    ``order_by`` must be unique within a group. A plain window would sort a whole group in one task, so large inputs
    are range-partitioned evenly: each partition is summed separately and offset by the totals of the preceding ones.
    """
    if is_small(df, SINGLE_SORT_SHARE):
        return _windowed(df, keys, order_by, value_cols)
    # Range boundaries are estimated by sampling, so materialize to give both reads the same partition ids.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(SLICE, spark_partition_id())
    )
    partition_key = struct(*keys, SLICE).alias(PIECE)
    subtotals_df = partitioned_df.groupBy(*keys, SLICE).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = _windowed(subtotals_df, keys, [SLICE], value_cols).select(
        partition_key,
        *(
            (col(f"running_{name}") - col(name)).alias(f"before_{name}")
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )
    running_window = (
        Window.partitionBy(PIECE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = partitioned_df.select("*", partition_key).join(offsets_df, PIECE)
    return joined_df.select(
        *df.columns,
        *(
            (col(f"before_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group and the ``group_size``."""
    counted_df = running_totals(df.withColumn(ONE, lit(1)), keys, order_by, [ONE])
    return counted_df.drop(ONE).withColumnsRenamed(
        {f"running_{ONE}": "rank", f"total_{ONE}": "group_size"}
    )


def _windowed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    base_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in value_cols),
    )

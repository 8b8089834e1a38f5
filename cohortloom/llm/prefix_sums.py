"""Distributed prefix sums in pseudo-random order, within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from cohortloom.operators.sizing import shuffle_partitions

RANGES_PER_PARTITION = 4


def with_prefix_sum(
    df: DataFrame,
    group_column: str,
    hash_column: str,
    tiebreakers: Sequence[str],
    value_column: str,
    projected_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_column`` within each group.

    Rows are ordered by ``hash_column``, then ``tiebreakers``. ``hash_column`` is a 64-bit hash, so its leading bits
    partition each group into even ranges without sampling the data. Each range is sorted and summed in one task, then
    offset by the totals of the preceding ranges. The result does not depend on the number of ranges.

    ``group_column`` must not contain nulls. ``df`` is scanned twice, unless the totals can be computed from
    ``projected_df``, a copy of its group, hash and value columns.
    """
    range_bits = (
        RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    range_id = shiftright(hash_column, 64 - range_bits).alias("_range")
    range_totals = (
        (df if projected_df is None else projected_df)
        .groupBy(group_column, range_id)
        .agg(F.sum(value_column).alias("_total"))
    )
    group_window = (
        Window.partitionBy(group_column)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_offsets = range_totals.select(
        group_column,
        "_range",
        (F.sum("_total").over(group_window) - col("_total")).alias("_shift"),
    )
    range_window = Window.partitionBy(group_column, "_range").orderBy(
        hash_column, *tiebreakers
    )
    running_sum = F.sum(value_column).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = df.select("*", range_id).join(
        range_offsets, [group_column, "_range"]
    )
    return with_offsets.select(
        *df.columns, (col("_shift") + running_sum - col(value_column)).alias("before")
    )

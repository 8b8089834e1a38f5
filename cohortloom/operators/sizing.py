"""Input size and skew checks that operators use to choose between a direct plan and a more partitioned one.

Both plans of an operator give the same result; the checks only decide which one is safe and cheaper.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, desc, struct

SMALL_INPUT_SETTING = "spark.cohortloom.smallInputBytes"
SMALL_INPUT_BYTES = 32 * 1024 * 1024
CODE_LIST_SHARE = 1 / 32

HOT_KEY_SETTING = "spark.cohortloom.hotKeyRows"
HOT_KEY_ROWS = 200_000

# Expected sample count for a key at the hot-key threshold, enough to distinguish it from a key with half the rows.
SAMPLE_ROWS_PER_HOT_KEY = 50
MAX_HOT_KEYS = 10_000

KEY = "_key"
PIECES = "_pieces"


def input_bytes(frame: DataFrame) -> int:
    """Return the total stored size of the sources of ``frame``. A source of unknown size is treated as very large."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(frame: DataFrame, share: float = 1.0) -> bool:
    """Return whether the input size of ``frame`` is at most ``share`` times the single-task size limit."""
    return input_bytes(frame) <= share * int(
        frame.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the input of ``frame`` is within the broadcast threshold, or no larger than a code list."""
    broadcast_threshold = frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    return input_bytes(frame) <= broadcast_threshold or is_small(frame, CODE_LIST_SHARE)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(frame: DataFrame) -> int:
    """Return the task count for heavy work: one per core, and at least the shuffle partition count for large inputs."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        num_cores
        if is_small(frame)
        else max(num_cores, shuffle_partitions(frame.sparkSession))
    )


class HotKeys(NamedTuple):
    """The top ``size`` hot keys of a DataFrame, each with the number of salt buckets to split it into."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @property
    def is_complete(self) -> bool:
        """Whether the table is below the MAX_HOT_KEYS limit, so no hot key was truncated."""
        return self.size < MAX_HOT_KEYS

    def mark(self, frame: DataFrame) -> DataFrame:
        """Add the salt bucket count ``PIECES``, null for non-hot keys. Broadcasts at most MAX_HOT_KEYS rows."""
        return (
            frame.withColumn(KEY, struct(*self.keys))
            .join(broadcast(self.table), KEY, "left")
            .drop(KEY)
        )


# Supplies the hot keys of a join input. It is only called if the join has to be salted.
HotKeySource = Callable[[], HotKeys]


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a small sample which keys have too many rows for one task."""
    fraction = min(
        1.0, SAMPLE_ROWS_PER_HOT_KEY / _hot_key_threshold(frame.sparkSession)
    )
    counts = frame.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return hot_keys_from_counts(counts, keys, col("count") / fraction)


def hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], rows: Column
) -> HotKeys:
    """Return the keys in ``counts`` whose row count, given by ``rows``, exceeds the hot-key threshold."""
    spark = counts.sparkSession
    num_buckets = ceil(rows / _hot_key_threshold(spark)).cast("int")
    hot_keys_df = counts.select(
        struct(*keys).alias(KEY), num_buckets.alias(PIECES)
    ).filter(col(PIECES) > 1)
    top_keys = hot_keys_df.orderBy(desc(PIECES)).limit(MAX_HOT_KEYS).toArrow()
    return HotKeys(
        spark.createDataFrame(top_keys, hot_keys_df.schema), keys, top_keys.num_rows
    )


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))

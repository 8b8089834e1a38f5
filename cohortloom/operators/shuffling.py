"""Deterministic pseudo-random splits, folds and permutations.

Randomness comes from a seeded hash of the key, so results are independent of row order and cluster
configuration, and a retried task produces the same rows.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lead, lit, pmod, when, xxhash64

from cohortloom.operators.running import with_rank
from cohortloom.operators.sizing import task_count

TRAIN, TEST = "train", "test"
ROWS_PER_CYCLE = 5_000


def stratified_split(
    df: DataFrame, key: str, stratum_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add a ``split`` column that assigns exactly ``test_fraction`` of each stratum (rounded) to the test set."""
    ranked_df = with_rank(df, [stratum_col], [_seeded_hash(key, "split", seed), key])
    is_test = col("rank") <= F.round(col("group_size") * test_fraction)
    return ranked_df.select(
        *df.columns, when(is_test, TEST).otherwise(TRAIN).alias("split")
    )


def stratified_folds(
    df: DataFrame, key: str, stratum_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within a stratum, fold sizes differ by at most one."""
    ranked_df = with_rank(df, [stratum_col], [_seeded_hash(key, "fold", seed), key])
    return ranked_df.select(
        *df.columns, ((col("rank") - 1) % num_folds + 1).cast("int").alias("fold")
    )


def is_sampled(key: str, share: float, salt: str, seed: int) -> Column:
    """Return a predicate that samples rows by key hash, with an approximate sampling fraction of ``share``."""
    return pmod(_seeded_hash(key, salt, seed), lit(1 << 32)) < share * (1 << 32)


def with_random_index(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``seat``, a 0-based row index in random order."""
    ranked_df = with_rank(df, [], [_seeded_hash(key, "seat", seed), key])
    return ranked_df.select(*df.columns, (col("rank") - 1).alias("seat"))


def random_affine_permutation(size: int, rng: random.Random) -> tuple[int, int]:
    """Return a random stride and shift such that ``(stride * index + shift) % size`` permutes ``range(size)``."""
    while math.gcd(stride := rng.randrange(size), size) != 1:
        continue
    return stride, rng.randrange(size)


def with_permuted_column(
    df: DataFrame, key: str, value: Column, name: str, rows: int, seed: int
) -> DataFrame:
    """Add column ``name`` as a random permutation of ``value``, which must be non-null. ``rows`` is the row count.

    Rows are hashed into buckets of bounded size, and values are rotated by one position within each bucket. This needs
    one shuffle and no join, and a row is equally likely to receive its value from any other row.
    """
    num_buckets = max(1, math.ceil(rows / ROWS_PER_CYCLE))
    bucketed_df = df.withColumns(
        {"cycle": pmod(_seeded_hash(key, "cycle", seed), lit(num_buckets)), name: value}
    )
    # Set the partition count explicitly so small inputs are not coalesced into one task before the model runs on them.
    partitioned_df = bucketed_df.repartition(min(num_buckets, task_count(df)), "cycle")
    window = Window.partitionBy("cycle").orderBy(_seeded_hash(key, "place", seed), key)
    return partitioned_df.withColumn(
        name, coalesce(lead(name).over(window), first(name).over(window))
    ).drop("cycle")


def _seeded_hash(key: str, salt: str, seed: int) -> Column:
    return xxhash64(lit(f"{salt} {seed}"), key)

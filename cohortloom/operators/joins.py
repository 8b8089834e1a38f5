"""Skew-aware joins to lookup tables with one row per key, so no hot key is sent to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from cohortloom.operators.sizing import (
    PIECES,
    HotKeys,
    HotKeySource,
    find_hot_keys,
    fits_broadcast,
    is_small,
    shuffle_partitions,
)
from cohortloom.sources.scratch import materialize

SALT = "_salt"
# Use a shuffle hash join if each lookup partition is at most this fraction of the small-input threshold.
HASH_TABLE_SHARE = 1 / 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    hot: HotKeySource | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup`` with an inner, left, semi or anti join.

    The lookup is broadcast if it is known to be small. One derived from large tables is materialized and measured
    first; if it is still too large, the join is salted. In that case hot keys are detected from ``rows``, unless
    ``hot`` supplies them, for example from the table that the rows were filtered from.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
        if not fits_broadcast(lookup):
            return salted_join(
                rows, lookup, hot() if hot else find_hot_keys(rows, keys), how
            )
    return rows.join(broadcast(lookup), keys, how)


def with_exists_flag(rows: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` flagging rows that match ``lookup`` (which must be distinct) on all its columns."""
    joined = join_lookup(
        rows, lookup.withColumn(name, lit(True)), lookup.columns, "left"
    )
    return joined.select(*rows.columns, col(name).isNotNull().alias(name))


def salted_join(
    rows: DataFrame, lookup: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``rows`` and replicates its lookup row for every salt value.

    The salt is derived from the input partition id. Unlike a row hash, this also distributes exact duplicates,
    and unlike a random number, it is stable across task retries. Spark does not push filters down past this
    expression, so filter ``rows`` beforehand.
    """
    # A hash join avoids sorting the much larger side, but only a sort-merge join can spill.
    can_hash = is_small(
        lookup, HASH_TABLE_SHARE * shuffle_partitions(lookup.sparkSession)
    )
    strategy = "shuffle_hash" if can_hash else "merge"
    if hot.size == 0:
        return rows.join(lookup.hint(strategy), list(hot.keys), how)
    num_salts = coalesce(col(PIECES), lit(1))
    salted_rows = (
        hot.mark(rows).withColumn(SALT, spark_partition_id() % num_salts).drop(PIECES)
    )
    replicated_lookup = (
        hot.mark(lookup)
        .withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
        .drop(PIECES)
    )
    return salted_rows.join(
        replicated_lookup.hint(strategy), [*hot.keys, SALT], how
    ).drop(SALT)

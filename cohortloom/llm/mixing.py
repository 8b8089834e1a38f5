"""Mix corpus sources according to target weights, using only built-in DataFrame functions.

Each source gets a word budget. The budget is filled with full epochs over the source, then with documents in a seeded
random order. The last document is truncated to meet the budget exactly.

A null source is treated as a regular source. Sources without a positive weight and documents with no words are never
sampled. Duplicate rows each count towards the size of their source and are sampled consecutively.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortloom.llm.corpus import field, repartition_if_small
from cohortloom.llm.prefix_sums import with_prefix_sum
from cohortloom.llm.words import first_words, word_count
from cohortloom.llm.workspace import keep
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.running import running_totals, with_rank
from cohortloom.operators.sizing import find_hot_keys


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings: ``share`` is the fraction of all words to sample, capped at ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = keep(documents.select(col(source_column).alias("source")).distinct())
    ranked = with_rank(sources, [], [col("source").asc_nulls_last()])
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns the document id, ``size``, ``source_size``, the source's ``target``, ``taken`` (words sampled) and
    ``source``. ``weights`` has the columns ``source`` and ``weight``. Per source, ``taken`` sums to the rounded target.
    """
    doc_sizes = _materialize_sizes(documents, config)
    allocated = _allocate_word_budgets(doc_sizes, doc_sizes, weights, config)
    return allocated.select(
        "row.*", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus with the columns of ``documents``, one row for each time a document is sampled.

    Repeated documents keep their id. At most one row per source has truncated text.
    """
    allocated = _allocate_word_budgets(
        _with_size_and_hash(documents, config),
        _materialize_sizes(documents, config),
        weights,
        config,
    ).filter(col("taken") > 0)
    samples = allocated.withColumn(
        "used", explode(sequence(lit(0), col("taken") - 1, col("size")))
    )
    remaining = col("taken") - col("used")
    text = field(config.text_column)
    sampled_text = when(
        remaining < col("size"), first_words(text, remaining)
    ).otherwise(text)
    return samples.select(
        *(
            (sampled_text if name == config.text_column else field(name)).alias(name)
            for name in documents.columns
        )
    )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to get a null-safe join and grouping key."""
    return struct(source.alias("source")).alias("origin")


def _with_size_and_hash(documents: DataFrame, config: MixConfig) -> DataFrame:
    rows = repartition_if_small(documents).select(struct("*").alias("row"))
    text = field(config.text_column)
    return rows.select(
        "row",
        _null_safe_source_key(field(config.source_column)),
        word_count(text).alias("size"),
        xxhash64(lit(config.seed), field(config.id_column), text).alias("draw"),
    )


def _materialize_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize word counts and sampling hashes, without the text, for reuse across aggregations."""
    return keep(
        _with_size_and_hash(documents, config).withColumn(
            "row", struct(field(config.id_column).alias(config.id_column))
        )
    )


def _allocate_word_budgets(
    df: DataFrame, doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    cumulative = with_prefix_sum(df, "origin", "draw", ["size"], "size", doc_sizes)
    find_hot_sources = partial(find_hot_keys, doc_sizes, ["origin"])
    with_targets = join_lookup(
        cumulative,
        _compute_source_targets(doc_sizes, weights, config),
        "origin",
        hot=find_hot_sources,
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = greatest(
        least(budget % epoch_size - col("before"), col("size")), lit(0)
    )
    return with_targets.withColumn(
        "taken",
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words,
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return ``origin``, ``source_size`` and ``target``, redistributing the excess budget of capped sources by weight.

    This is water-filling: each target ends up at ``min(limit, water_level * weight)``. Sources reach their cap in order
    of ``limit / weight``. The water level is the maximum remaining budget per unit of remaining weight, taken over
    every possible number of capped sources.
    """
    source_weights = weights.groupBy(_null_safe_source_key(col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    with_limits = source_sizes.join(source_weights, "origin", "left").withColumn(
        "limit", col("source_size") * float(config.max_epochs)
    )
    sources = keep(with_limits.withColumn("weight", greatest("weight", lit(0.0))))
    order = [try_divide("limit", "weight").asc_nulls_last(), "origin"]
    cumulative = running_totals(
        sources, [], order, ["limit", "weight", "source_size"]
    ).filter(col("weight") > 0)
    remaining_words = col("total_source_size") * float(config.share) - (
        col("running_limit") - col("limit")
    )
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    water_level = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "origin",
        "source_size",
        least("limit", col("weight") * water_level).alias("target"),
    )

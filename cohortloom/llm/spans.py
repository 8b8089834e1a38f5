"""Helpers for merging document byte spans, finding duplicate spans and removing them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    lit,
    struct,
    when,
)

from cohortloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    segment_sums,
)
from cohortloom.llm.batches import prepare_workers
from cohortloom.llm.corpus import (
    field,
    join_by_key,
    null_to_empty,
    repartition_if_small,
)

# A document span and the digest of its bytes. ``later`` is true if the digest already occurred in the same slice.
OCCURRENCE_SCHEMA = "digest long, key long, start int, length int, later boolean"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def text_bytes(corpus: DataFrame, text_column: str) -> DataFrame:
    """Select ``key`` and the UTF-8 encoded ``text``, treating null text as empty."""
    return corpus.select(
        "key", null_to_empty(field(text_column)).cast("binary").alias("text")
    )


def sort_partitions_by_key(texts: DataFrame) -> DataFrame:
    """Sort each partition by key, so earlier documents come first and task retries produce the same slices."""
    return repartition_if_small(texts).sortWithinPartitions("key")


def digest_window() -> WindowSpec:
    """Return a window that groups each slice's first occurrence of a digest.

    Later occurrences are known duplicates, so they are also partitioned by document to avoid skew on frequent digests.
    """
    return Window.partitionBy("digest", when(col("later"), col("key")))


def merge_spans(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per text. Text indices must be small non-negative integers."""
    offset = text_idx.astype(np.int64) << 32
    order = np.argsort(offset + start)
    sorted_start = (offset + start)[order]
    max_end = np.maximum.accumulate((offset + end)[order])
    is_gap = np.ones(len(sorted_start) + 1, bool)
    is_gap[1:-1] = sorted_start[1:] > max_end[:-1]
    return (
        sorted_start[is_gap[:-1]] >> 32,
        sorted_start[is_gap[:-1]] & 0xFFFFFFFF,
        max_end[is_gap[1:]] & 0xFFFFFFFF,
    )


def remove_spans(
    corpus: DataFrame, spans: DataFrame, text_column: str, min_run_bytes: int = 1
) -> DataFrame:
    """Merge ``spans`` (``key``, ``start``, ``end``) and remove those of at least ``min_run_bytes`` from the corpus.

    Returns ``row``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for each document.
    """
    prepare_workers(corpus.sparkSession)

    @arrow_udf(f"struct<kept: binary, spans: {SPANS_TYPE}>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans_from_texts(texts, span_lists, min_run_bytes)

    spans_by_key = spans.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("found")
    )
    text = null_to_empty(field(text_column)).cast("binary")
    has_spans = col("found").isNotNull()
    result = remove_spans_udf(when(has_spans, text).otherwise(lit(b"")), "found")
    kept_bytes = when(has_spans, result.kept).otherwise(text)
    return join_by_key(corpus, spans_by_key, "left").select(
        "row",
        length(text).cast("long").alias("n_bytes"),
        (length(text) - length(kept_bytes)).cast("long").alias("n_removed"),
        result.spans.alias("spans"),
        kept_bytes.alias("kept"),
    )


def _remove_spans_from_texts(
    texts: pa.Array, span_lists: pa.Array, min_run_bytes: int
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    spans = span_lists.flatten()
    counts = pc.list_value_length(span_lists).fill_null(0).to_numpy()
    parent_idx = np.repeat(np.arange(len(texts)), counts)
    text_idx, start, end = merge_spans(
        parent_idx, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    meets_min_length = end - start >= min_run_bytes
    text_idx = text_idx[meets_min_length]
    start = start[meets_min_length]
    end = end[meets_min_length]
    edges = np.concatenate(
        [
            [0],
            np.stack(
                [offsets[text_idx] + start, offsets[text_idx] + end], axis=1
            ).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    kept_bytes = to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(segment_sums(end - start, span_offsets)),
    )
    removed_spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )
    return pa.StructArray.from_arrays([kept_bytes, removed_spans], ["kept", "spans"])

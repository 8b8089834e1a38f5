"""Passage deduplication using content-defined chunking with a gear rolling hash.

A chunk ends at a local maximum of the rolling hash. Boundaries depend only on the surrounding bytes, so a passage is
chunked the same way wherever it appears, and an insertion only affects nearby chunks. A chunk is a duplicate if its
digest occurs in a document with a smaller id or earlier in the same document. Only sufficiently long runs of duplicate
chunks are removed, which preserves common phrases and the first occurrence of each passage.

Boundaries never split a character and prefer line or word breaks where available, so the output is valid text. The few
words of a passage before its first and after its last complete chunk are also kept. Null text becomes an empty string.
A duplicate row has all of its text removed, unless that text is shorter than the minimum run length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, row_number

from cohortloom.llm.arrays import (
    byte_hashes,
    hash_values,
    extract_byte_ranges,
    flatten_bytes,
    is_duplicate,
    segment_indices,
    concat_ranges,
    sliding_extreme,
)
from cohortloom.llm.batches import Columns, map_slices
from cohortloom.llm.corpus import field, to_keyed_rows
from cohortloom.llm.spans import (
    OCCURRENCE_SCHEMA,
    remove_spans,
    sort_partitions_by_key,
    digest_window,
    text_bytes,
)
from cohortloom.llm.workspace import keep

# The 32-bit hash shifts by two bits per byte, so it depends only on the last 16 bytes.
GEAR_SHIFT = 2
GEAR_WINDOW = 32 // GEAR_SHIFT
WHITESPACE_BYTES = b" \t\n\v\f\r"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking and duplicate removal.

    A boundary has the highest hash within ``horizon`` bytes on either side, giving chunks of about twice that size.
    Periodic text has no such maximum and is split every ``max_chunk_bytes``. Duplicate runs of at least
    ``min_run_bytes`` are removed; the defaults catch 50-word passages but keep single sentences.
    """

    horizon: int = 16
    max_chunk_bytes: int = 256
    min_run_bytes: int = 150

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.max_chunk_bytes < 4:
            raise ValueError(
                "the horizon must be positive, and a chunk must have room for any character"
            )


def find_duplicate_passages(
    documents_df: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes``, ``n_removed``, removed byte ranges (``spans``) and ``kept_text``."""
    deduped_df = _deduplicate_chunks(
        to_keyed_rows(documents_df, id_column), text_column, chunking
    )
    kept_text = col("kept").cast("string").alias("kept_text")
    return deduped_df.select(
        field(id_column).alias(id_column), "n_bytes", "n_removed", "spans", kept_text
    )


def drop_duplicate_passages(
    documents_df: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, preserving all columns. Documents consisting entirely of duplicates are dropped."""
    deduped_df = _deduplicate_chunks(
        to_keyed_rows(documents_df, id_column), text_column, chunking
    )
    remaining_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_bytes"))
    )
    text = col("kept").cast("string")
    return remaining_df.select(
        *(
            (text if name == text_column else field(name)).alias(name)
            for name in documents_df.columns
        )
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + code[byte]`` at every position, vectorised by doubling the window."""
    hashes, window_size = byte_hashes(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(
            GEAR_SHIFT * window_size
        )
        window_size *= 2
    return hashes


def chunk_bounds(
    data: np.ndarray, offsets: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """Return the chunk boundaries of the texts delimited by ``offsets``. Each text is chunked independently."""
    horizon = chunking.horizon
    # The top two bits rank a boundary after a byte, lowest first: mid-character, between characters, words or lines.
    priorities = np.full(256, 1 << 30, np.uint32)
    priorities[list(WHITESPACE_BYTES)], priorities[ord("\n")] = 2 << 30, 3 << 30
    scores = gear_hashes(data) >> np.uint32(2) | priorities.take(data)
    is_continuation_byte = data & np.uint8(0xC0) == 0x80
    scores[:-1] *= ~is_continuation_byte[1:]
    window_max = sliding_extreme(np.maximum, scores, horizon)
    centre = scores[horizon:-horizon]
    boundaries = (
        np.flatnonzero(
            (centre > window_max[: len(centre)]) & (centre >= window_max[horizon + 1 :])
        )
        + horizon
        + 1
    )
    doc_indices = segment_indices(offsets, boundaries)
    boundaries = boundaries[
        (boundaries - offsets[doc_indices] >= GEAR_WINDOW + horizon)
        & (offsets[doc_indices + 1] - boundaries > horizon)
    ]
    boundaries = np.sort(
        np.concatenate([boundaries, np.unique(offsets)]), kind="stable"
    )

    num_forced = (np.diff(boundaries) - 1) // chunking.max_chunk_bytes
    forced_boundaries = (
        np.repeat(boundaries[:-1], num_forced)
        + concat_ranges(np.ones_like(num_forced), num_forced) * chunking.max_chunk_bytes
    )
    for _ in range(3):
        forced_boundaries -= is_continuation_byte[forced_boundaries]
    return np.sort(np.concatenate([boundaries, forced_boundaries]), kind="stable")


def _deduplicate_chunks(
    corpus_df: DataFrame, text_column: str, chunking: ChunkingConfig
) -> DataFrame:
    chunks_df = map_slices(
        sort_partitions_by_key(text_bytes(corpus_df, text_column)),
        partial(_chunk_batch, chunking=chunking),
        OCCURRENCE_SCHEMA,
    )
    is_duplicate_chunk = col("later") | (
        row_number().over(digest_window().orderBy("key", "start")) > 1
    )
    duplicates_df = chunks_df.withColumn("is_repeat", is_duplicate_chunk).filter(
        "is_repeat"
    )
    spans_df = keep(
        duplicates_df.select(
            "key", "start", (col("start") + col("length")).alias("end")
        )
    )
    return remove_spans(corpus_df, spans_df, text_column, chunking.min_run_bytes)


def _chunk_batch(batch: pa.RecordBatch, chunking: ChunkingConfig) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    boundaries = chunk_bounds(data, offsets, chunking)
    doc_indices = segment_indices(offsets, boundaries[:-1])
    digests = hash_values(extract_byte_ranges(data, boundaries[:-1], boundaries[1:]))
    return {
        "digest": digests,
        "key": batch["key"].take(doc_indices),
        "start": boundaries[:-1] - offsets[doc_indices],
        "length": np.diff(boundaries),
        "later": is_duplicate(digests),
    }

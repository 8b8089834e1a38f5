"""Pack documents into fixed-length sequences with few splits and little padding.

``tokenize_and_split`` splits only documents that are longer than a sequence. ``assign_to_sequences`` solves the
cutting-stock problem for the histogram of piece lengths, ranks the pieces of each length, and maps each rank to a slot
in a cutting pattern. ``assemble_sequences`` concatenates the token ids of each sequence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from cohortloom.llm import cutting_stock
from cohortloom.llm.arrays import to_binary_array, concat_ranges
from cohortloom.llm.batches import Columns, map_slices
from cohortloom.llm.corpus import field, null_to_empty, repartition_if_small
from cohortloom.llm.prefix_sums import with_prefix_sum
from cohortloom.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, Encoding
from cohortloom.llm.workspace import keep
from cohortloom.sources.literals import literal_table

SLOT_SCHEMA = "length long, slots array<struct<first_rank: long, first_sequence: long, first_offset: long, copies: long>>"
PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_and_split(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns one row per piece: ``doc_id``, its ``start`` offset in the document, ``length``, ``doc_tokens``, and ``ids``
    as little-endian 32-bit integers. Null or empty text yields one piece containing only the end-of-document token.
    Duplicate rows each produce their own pieces.
    """
    texts = repartition_if_small(documents).select(
        col(id_column).alias("doc_id"), null_to_empty(text_column).alias("text")
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, start long, length long, doc_tokens long, ids binary"
    return map_slices(
        texts,
        partial(_tokenize_and_split_batch, encoding=encoding, capacity=capacity),
        schema,
        ENCODING_SLICE_BYTES,
    )


def assign_to_sequences(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both contiguous from 0. ``length`` must be 1 to ``capacity``.

    Pieces of equal length are ranked by a seeded hash of their columns, so adjacent pieces in a sequence are unrelated
    and the result is deterministic. Only the length histogram (at most ``capacity`` rows) is collected to the driver.
    """
    rows = keep(pieces.drop(*PLACEMENT_COLUMNS)).select(struct("*").alias("row"))
    hashed = rows.select(
        "row",
        field("length").cast("long").alias("length"),
        xxhash64(lit(seed), "row").alias("draw"),
        lit(1).alias("piece"),
    )
    histogram = dict(
        hashed.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = _build_slot_table(
        pieces.sparkSession, cutting_stock.solve(histogram, capacity)
    )
    ranked = with_prefix_sum(hashed, "length", "draw", [], "piece").join(
        broadcast(slots), "length"
    )
    assigned_slot = element_at(
        F.filter("slots", lambda slot: slot.first_rank <= col("before")), -1
    )
    assigned = ranked.select("row", "length", "before", inline(array(assigned_slot)))
    rank_in_slot = col("before") - col("first_rank")
    return assigned.select(
        "row.*",
        (
            col("first_sequence") + call_function("div", rank_in_slot, col("copies"))
        ).alias("sequence_id"),
        (col("first_offset") + rank_in_slot % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return ``ids`` (padded to ``capacity``), ``n_tokens``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    padding = unhex(repeat(pad_hex, (capacity - col("n_tokens")).cast("int")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_and_split_batch(
    batch: pa.RecordBatch, encoding: Encoding, capacity: int
) -> Columns:
    token_ids, doc_bounds = encoding.encode(batch["text"])
    doc_lengths = np.diff(doc_bounds)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    piece_bounds = np.append(doc_bounds[doc_indices] + starts, len(token_ids))
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts,
        "length": np.diff(piece_bounds),
        "doc_tokens": doc_lengths[doc_indices],
        "ids": to_binary_array(token_ids, piece_bounds),
    }


def _build_slot_table(
    spark: SparkSession, plan: cutting_stock.CuttingPlan
) -> DataFrame:
    """Build a lookup table of the rank ranges assigned to each pattern, keyed by piece length.

    A plan has only a few patterns per length, so the table is small.
    """
    slots = defaultdict(list)
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.uses.items():
        offset = 0
        for length, copies in Counter(pattern).items():
            slots[length].append((next_rank[length], first_sequence, offset, copies))
            next_rank[length] += n_sequences * copies
            offset += length * copies
        first_sequence += n_sequences
    return literal_table(spark, slots.items(), SLOT_SCHEMA)

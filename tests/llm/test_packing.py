"""Tests for the cutting-stock solver and lossless sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from cohortloom.llm import cutting_stock, queries
from cohortloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from cohortloom.llm.tokenizing import Encoding
from cohortloom.sources.literals import literal_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    token_ids_to_bytes,
    reference_token_ids,
    generate_text,
    stored_rows,
    make_edge_case_documents,
)

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"


def assert_valid_packing(pieces, capacity):
    """Assert that sequences are numbered from 0 and have no gaps or overflow, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing pairs 51 with 27, so it needs 11 sequences for every 9 that are needed
    # with the patterns 51 + 26 + 23 and 27 + 27 + 23 + 23.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert (
        sum(cutting_stock.solve(histogram, 100, max_pricings=0).uses.values()) == 11_000
    )
    assert cutting_stock.solve(histogram, 100).uses == {
        (51, 26, 23): 6000,
        (27, 27, 23, 23): 3000,
    }


@pytest.mark.parametrize("seed", range(8))
def test_plan_covers_histogram_exactly_and_is_near_lower_bound(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.randint(1, 10 ** (seed + 2))
        for length in rng.sample(range(1 + 4 * seed, 129), 30)
    }
    plan = cutting_stock.solve(histogram, 128)
    packed_counts = Counter()
    for pattern, num_uses in plan.uses.items():
        assert sum(pattern) <= 128
        packed_counts.update(
            {length: num_uses * pattern.count(length) for length in pattern}
        )
    assert packed_counts == histogram
    assert (
        plan.lower_bound * (1 - 1e-9)
        <= sum(plan.uses.values())
        <= plan.lower_bound * 1.0002 + 4
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 50, seed) for seed in range(200)),
        *["the same short text"] * 100,
    ]
    pieces_df = tokenize_and_split(
        documents(spark, texts), Encoding.from_file(BYTE_BPE_TOKENIZER, 0), 64
    )
    assigned_df = assign_to_sequences(pieces_df, 64)
    rows = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df, 64, 7).collect()
    }
    assert (
        assert_valid_packing(rows, 64)
        == len(sequences)
        <= 1.002 * sum(row.length for row in rows) / 64 + 2
    )

    restored = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.start):
        restored[row.doc_id] += sequences[row.sequence_id].ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert restored == {
        doc_id: token_ids_to_bytes(reference_token_ids(BYTE_BPE_TOKENIZER, text, 0))
        for doc_id, text in enumerate(texts)
    }
    assert all(
        row.ids[4 * row.n_tokens :] == token_ids_to_bytes([7] * (64 - row.n_tokens))
        for row in sequences.values()
    )
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        assign_to_sequences(pieces_df.repartition(5), 64)
    )


def test_packing_preserves_duplicate_rows(spark):
    df = make_edge_case_documents(spark)
    rows = assign_to_sequences(
        tokenize_and_split(df, Encoding.from_file(BYTE_BPE_TOKENIZER, 0), 1024), 1024
    ).collect()
    assert_valid_packing(rows, 1024)
    expected = [
        (
            row.doc_id,
            token_ids_to_bytes(reference_token_ids(BYTE_BPE_TOKENIZER, row.text, 0)),
        )
        for row in df.collect()
    ]
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(expected)


def test_empty_input_yields_no_sequences(spark):
    assigned_df = assign_to_sequences(
        tokenize_and_split(
            documents(spark, []), Encoding.from_file(BYTE_BPE_TOKENIZER, 0), 8
        ),
        8,
    )
    assert assemble_sequences(assigned_df, 8, 0).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_to_sequences(
            literal_table(spark, [(8,), (9,), (0,), (None,)], "length long"), 8
        )


def test_packed_pieces_cover_corpus_with_minimal_padding(spark, data):
    token_ids = {
        row["doc_id"]: reference_token_ids(BYTE_BPE_TOKENIZER, row["text"], 0)
        for row in stored_rows(data, "documents")
    }
    pieces = queries.packed_pieces(spark, data).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(
                token_ids[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert assert_valid_packing(pieces, 1024) <= 1.01 * math.ceil(
        packed_counts.total() / 1024
    )

"""Tests for exact substring deduplication, compared against a brute-force set of all substrings."""

import hashlib
import random
import re

import numpy as np
import pytest

from cohortloom.llm import queries
from cohortloom.llm.prefix_free import ParsingConfig, find_triggers
from cohortloom.llm.suffix_dedup import find_duplicate_substrings
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    make_edge_case_documents,
)


def brute_force_dedup(texts, match_length):
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - match_length + 1):
            if data[start : start + match_length] in seen:
                duplicate_mask[start : start + match_length] = b"\1" * match_length
            seen.add(data[start : start + match_length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append((doc_id, len(data), sum(duplicate_mask), spans, deduplicated))
    return rows


@pytest.mark.parametrize("letters", [1, 2, 200])
@pytest.mark.parametrize("length", [9, 25, 100])
def test_every_match_length_window_contains_complete_trigger(letters, length):
    data = np.random.default_rng(0).integers(0, letters, 50_000, np.uint8)
    config = ParsingConfig(length)
    _, positions, head_lengths = find_triggers(data, np.array([0, len(data)]), config)
    starts = np.arange(len(data) - length + 1)
    assert (
        positions[np.searchsorted(positions, starts)] + config.trigger_bytes
        <= starts + length
    ).all()
    assert (head_lengths + 1).sum() == positions[-1] + 1


@pytest.mark.parametrize("shard_rows", [3, 2000])
def test_matches_brute_force_for_duplicates_near_match_length(spark, shard_rows):
    rng = random.Random(0)
    passage = generate_text(80, "passage")
    ascii_text = passage.encode("ascii", "ignore").decode()
    texts = [
        ascii_text,
        f"#{ascii_text[:99]}#",
        f"#{ascii_text[100:200]}#",
        ascii_text[300:350],
        ascii_text[350:400],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    for seed in range(150):
        start = rng.randrange(200)
        excerpt = passage[start : start + rng.randint(50, 260)]
        texts.append(
            generate_text(seed % 7, seed)
            + excerpt * rng.choice([1, 1, 3])
            + generate_text(seed % 5, -seed)
        )
    texts += ["a" * 99, "a" * 100, "a" * 101, "\0" * 99 + "x", "b" * 101]
    assert_rows(
        find_duplicate_substrings(documents(spark, texts), shard_rows=shard_rows),
        brute_force_dedup(texts, 100),
    )


def test_matches_brute_force_for_small_alphabet(spark, either_plan):
    rng = random.Random(1)
    texts = ["".join(rng.choices("\0a", k=rng.randrange(120))) for _ in range(300)]
    assert_rows(
        find_duplicate_substrings(documents(spark, texts), 17, shard_rows=4),
        brute_force_dedup(texts, 17),
    )


def test_duplicate_row_is_treated_as_later_occurrence(spark):
    rows = find_duplicate_substrings(make_edge_case_documents(spark)).collect()
    assert len(rows) == 5
    assert [(row.doc_id, row.kept) for row in rows if row.n_removed] == [(7, b"")]


def test_empty_input_yields_no_rows(spark):
    assert find_duplicate_substrings(documents(spark, [])).isEmpty()


def test_repeated_string_report_matches_brute_force(spark, small_data):
    rows = brute_force_dedup(
        [row["text"] for row in stored_rows(small_data, "documents")], 100
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in rows
    ]
    assert_rows(queries.repeated_string_report(spark, small_data), expected)

"""Tests for content-defined chunking and passage deduplication."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortloom.llm import queries
from cohortloom.llm.arrays import byte_hashes, flatten_bytes
from cohortloom.llm.chunk_dedup import (
    ChunkingConfig,
    chunk_bounds,
    drop_duplicate_passages,
    gear_hashes,
    find_duplicate_passages,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    make_edge_case_documents,
    split_words,
)


def chunks(*texts):
    data, offsets = flatten_bytes(pa.array([text or "" for text in texts]))
    return [
        data[start:end].tobytes()
        for start, end in pairwise(chunk_bounds(data, offsets, ChunkingConfig()))
    ]


def reference_chunk_dedup(texts):
    """Deduplicate passages in a single pass using a set of seen chunks. Return (index, text) pairs."""
    seen, deduped_texts = set(), []
    for text in texts:
        duplicate_mask, data = b"", (text or "").encode()
        for chunk in chunks(text):
            duplicate_mask += (b"x" if chunk in seen else b" ") * len(chunk)
            seen.add(chunk)
        for run in reversed(
            list(
                re.finditer(b"x{%d,}" % ChunkingConfig().min_run_bytes, duplicate_mask)
            )
        ):
            data = data[: run.start()] + data[run.end() :]
        deduped_texts.append(data.decode())
    return list(enumerate(deduped_texts))


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(generate_text(30, 0).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte_hash in byte_hashes(data).tolist():
        rolling_hash = ((rolling_hash << 2) + byte_hash) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_are_bounded_valid_utf8_and_independent_of_batching():
    batch_chunks = chunks(*EDGE_CASE_TEXTS)
    assert batch_chunks == [chunk for text in EDGE_CASE_TEXTS for chunk in chunks(text)]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(
        filter(None, EDGE_CASE_TEXTS)
    )
    assert (
        0 < min(map(len, batch_chunks))
        and max(map(len, batch_chunks)) <= ChunkingConfig().max_chunk_bytes + 3
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2000, 1)
    before = chunks(text)
    after = chunks(f"{text[:500]}inserted{text[500:]}")
    assert len(before) > 300 and len(set(before) - set(after)) <= 3


def test_removes_duplicate_passages_but_keeps_first_occurrences_and_short_lines(spark):
    passages = [generate_text(51, f"passage {n}") for n in range(300)]
    greeting = generate_text(12, "greeting")
    texts = [
        f"{greeting}\n{generate_text(30 + n % 9, n)} {passages[n % 300]} {generate_text(40, -n - 1)}"
        for n in range(600)
    ]
    for row in find_duplicate_passages(documents(spark, texts)).collect():
        text = texts[row.doc_id]
        passage = passages[row.doc_id % 300]
        if row.doc_id < 300:
            assert (row.n_removed, row.kept_text) == (0, text)
        else:
            prefix, suffix = text.split(passage)
            assert row.kept_text.startswith(prefix) and row.kept_text.endswith(
                suffix.lstrip()
            )
            assert row.n_removed > len(passage.encode()) / 2 and set(
                split_words(row.kept_text)
            ) <= set(split_words(text))


def test_edge_cases_and_many_duplicates_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(100, "copy")] * 200]
    assert_rows(
        find_duplicate_passages(documents(spark, texts)).select("doc_id", "kept_text"),
        reference_chunk_dedup(texts),
    )


def test_drops_duplicate_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduped_docs = drop_duplicate_passages(docs)
    assert deduped_docs.columns == docs.columns
    assert_rows(
        deduped_docs, {(row[0], row[1] or "", *row[2:]) for row in docs.collect()}
    )
    assert drop_duplicate_passages(documents(spark, [])).isEmpty()


def test_repeated_passage_report_matches_reference(spark, data):
    texts = [row["text"] for row in stored_rows(data, "documents")]
    assert_rows(
        queries.repeated_passage_report(spark, data).select("doc_id", "text"),
        reference_chunk_dedup(texts),
    )

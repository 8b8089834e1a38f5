"""Tests for the corpus pipeline, using a synthetic corpus with a case targeting each stage."""

from collections import Counter

import corpus_pipeline
from cohortloom.llm.workspace import keep
from cohortloom.sources.literals import literal_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    reference_token_ids,
    generate_text,
    make_edge_case_documents,
    split_words,
)


def run_stages(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, "unused"))
        results.append(docs)
    return results


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(80, "passage")
    texts = {doc_id: generate_text(200, doc_id) for doc_id in range(60)} | {
        60: "too short",
        61: generate_text(200, "junk").replace(" ", "### "),
        62: generate_text(200, 0) + " And a few more words.",
        63: f"{generate_text(100, 'first')}\n{passage}",
        64: f"{generate_text(100, 'second')}\n{passage}",
    }
    rows = [
        (doc_id, text, "en", "a" if doc_id > 40 else "b", len(text))
        for doc_id, text in texts.items()
    ]
    docs = literal_table(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars long")
    results = run_stages(spark, docs)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, near_deduped, passage_deduped, mixed, packed = (
        result.collect() for result in results
    )

    assert set(texts) - {row.doc_id for row in filtered} == {60, 61}
    assert {row.doc_id for row in filtered} - {row.doc_id for row in near_deduped} == {
        62
    }
    assert [row.doc_id for row in passage_deduped if row.text != texts[row.doc_id]] == [
        64
    ]
    assert all(row.n_chars == len(row.text) for row in [*passage_deduped, *mixed])

    word_counts = Counter()
    token_counts = Counter()
    packed_token_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(split_words(row.text))
        token_counts[row.doc_id] += len(
            reference_token_ids("byte_bpe_50k.json", row.text, 0)
        )
    for row in packed:
        packed_token_counts[row.doc_id] += row.length
    total_words = sum(len(split_words(row.text)) for row in passage_deduped)
    assert (
        word_counts
        == {"a": round(total_words * 5 / 7), "b": round(total_words * 2 / 7)}
        and packed_token_counts == token_counts
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    make_edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {7, None}


def test_empty_corpus_produces_empty_output(spark):
    docs = literal_table(spark, [], f"{DOCUMENT_SCHEMA}, n_chars long")
    assert all(result.isEmpty() for result in run_stages(spark, docs))

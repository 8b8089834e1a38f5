"""Tests for Lempel-Ziv fingerprints, compared against exact Jaccard similarity of the phrase sets."""

import pytest
from pyspark.sql.functions import lit

from cohortloom.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    lz78_phrases,
    with_fingerprints,
    with_similarity,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_edge_case_documents,
)


def jaccard(left, right):
    return len(lz78_phrases(left) & lz78_phrases(right)) / len(
        lz78_phrases(left) | lz78_phrases(right)
    )


def test_lz78_phrases_are_shortest_unseen_substrings():
    assert lz78_phrases("abaabababé😀a") == {"a", "b", "aa", "ba", "bab", "é", "😀"}


def test_similarity_is_exact_when_all_phrases_fit_in_fingerprint():
    left = generate_text(20, 1)
    right = generate_text(25, 2)
    assert estimate_similarity(fingerprint(left), fingerprint(right)) == pytest.approx(
        jaccard(left, right)
    )


@pytest.mark.parametrize("words", [300, 30_000])
def test_similarity_approximates_jaccard_over_full_text(words):
    text = generate_text(words, "text")
    other = generate_text(words, "other")
    variants = [
        text[: int(len(text) * overlap)] + other[int(len(other) * overlap) :]
        for overlap in (1, 0.7, 0.3, 0)
    ]
    estimates = [
        estimate_similarity(fingerprint(text), fingerprint(variant))
        for variant in variants
    ]
    assert estimates == pytest.approx(
        [jaccard(text, variant) for variant in variants], abs=0.1
    )
    assert estimates[0] == 1 > estimates[1] > estimates[2] > estimates[3]


def test_similarity_of_edge_case_texts_to_self_and_empty_text(spark):
    df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "nothing", lit(None).cast("string")
    )
    fingerprints_df = with_fingerprints(df, {"own": "text", "empty": "nothing"})
    similarity_df = with_similarity(
        fingerprints_df, {"to_self": ("own", "own"), "to_empty": ("own", "empty")}
    )
    expected = [
        (doc_id, fingerprint(text), b"", 1.0, float(not text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows(
        similarity_df.select("doc_id", "own", "empty", "to_self", "to_empty"), expected
    )


def test_with_fingerprints_preserves_rows_and_overwrites_existing_column(spark):
    df = make_edge_case_documents(spark)
    result_df = with_fingerprints(df, {"digest": "text"})
    assert result_df.columns == df.columns
    assert_rows(
        result_df.select("doc_id", "digest"),
        [(row.doc_id, fingerprint(row.text)) for row in df.collect()],
    )
    assert with_fingerprints(documents(spark, []), {"digest": "text"}).isEmpty()

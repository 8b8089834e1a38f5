"""Tests for text statistics, robust covariance fits and quality filtering. All low-quality text is synthetic."""

from collections import Counter

import numpy as np
import pytest

from cohortloom.llm import queries
from cohortloom.llm.quality import drop_low_quality, evaluate_quality
from cohortloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    with_distances,
)
from cohortloom.llm.workspace import Workspace
from cohortloom.sources.literals import literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    make_edge_case_documents,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_rules(number, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        number,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def generate_tabular_text(seed):
    return generate_text(150, seed).replace(" ", " | ")


def test_text_statistics_and_base_rules_at_thresholds(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a b\n \n \na b\na b\r\n<#> a b a b a",
        "a b",
        "c a b c",
    ]
    quality_df = evaluate_quality(documents(spark, texts))
    assert_rows(
        quality_df.select(*BASE_COLUMNS), map(base_rules, range(len(texts)), texts)
    )
    assert all(
        row.kept != row.base_failed and row.distance is None
        for row in quality_df.collect()
    )


def test_fit_is_robust_to_one_third_outliers(spark, either_plan):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 380.0], [380.0, 400.0]])
    centres = {1: (0, 0), 2: (500, -300)}
    rows = [
        (group, point.tolist(), is_outlier)
        for group, centre in centres.items()
        for is_outlier, shift, count in ((False, (0, 0), 4000), (True, (35, -35), 2000))
        for point in rng.multivariate_normal(np.add(centre, shift), covariance, count)
    ]
    with Workspace(spark) as workspace:
        df = workspace.store(
            literal_table(
                spark, rows, "group long, features array<double>, is_outlier boolean"
            )
        )
        fits_df = fit_groups(df, 2, 0.6, workspace)
        for fit in fits_df.collect():
            assert fit.centre == pytest.approx(centres[fit.group], abs=2)
            scatter = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
            assert scatter / scatter[0, 0] == pytest.approx(covariance / 400, abs=0.05)
        distances_pdf = with_distances(df, fits_df, 2).toPandas()
    assert (
        (distances_pdf["squared_distance"] > chi_square_quantile(0.999, 2))
        == distances_pdf["is_outlier"]
    ).mean() > 0.995


def test_detects_outliers_per_source_with_language_fallback_for_small_sources(spark):
    cases = [
        *(
            (generate_text(80 + 5 * seed, seed), "en", "web", True)
            for seed in range(150)
        ),
        *((generate_tabular_text(seed), "en", "web", False) for seed in range(30)),
        *((generate_tabular_text(seed), "en", None, True) for seed in range(45)),
        (generate_text(200, "shouted").upper(), "en", "web", False),
        (generate_text(200, "list").replace(" ", "\n"), "en", "web", False),
        (" ".join(str(7919 * n) for n in range(200)), "en", "web", False),
        (generate_text(20_000, "one long line").replace("\n", " "), "en", "web", True),
        (generate_text(200, "stranger"), "en", None, False),
        (generate_text(200, "small"), "en", "small", True),
        (generate_tabular_text("small"), "en", "small", False),
        (generate_text(200, "rare"), None, "web", True),
        (generate_tabular_text("rare"), None, "web", False),
    ]
    df = literal_table(
        spark,
        [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)],
        DOCUMENT_SCHEMA,
    )
    assert_rows(
        evaluate_quality(df).select("doc_id", "kept"),
        [(doc_id, case[3]) for doc_id, case in enumerate(cases)],
    )


def test_drop_low_quality_preserves_duplicate_rows_and_all_columns(spark):
    df = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert_rows(filtered_df, df.where("text IS NOT NULL").collect())
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_quality_report_matches_held_out_labels(spark, data):
    report_df = queries.quality_report(spark, data)
    expected = [
        base_rules(row["doc_id"], row["text"]) for row in stored_rows(data, "documents")
    ]
    assert_rows(report_df.select(*BASE_COLUMNS), expected)
    predictions = {
        row.doc_id: row.kept for row in report_df.where("NOT base_failed").collect()
    }
    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in stored_rows(data, "labels")
        if row["doc_id"] in predictions
    }
    assert len(set(labels.values())) == 2 and labels.items() <= predictions.items()
    assert report_df.where("base_failed AND kept").isEmpty()

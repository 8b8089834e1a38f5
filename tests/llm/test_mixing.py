"""Tests for source mixing: per-source targets, exact word budgets and the sampled documents."""

from collections import Counter

import pytest

from cohortloom.llm import queries
from cohortloom.llm.mixing import MixConfig, cyclic_weights, mix_documents, plan_mix
from cohortloom.sources.literals import literal_table
from tests.comparing import assert_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    make_edge_case_documents,
    split_words,
)


def make_corpus(spark, sizes_by_source):
    pairs = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    rows = [
        (doc_id, generate_text(size, doc_id), "en", source)
        for doc_id, (source, size) in enumerate(pairs)
    ]
    return literal_table(spark, rows, DOCUMENT_SCHEMA)


def weights(spark, **source_weights):
    return literal_table(spark, source_weights.items(), "source string, weight double")


def reference_targets(sizes, source_weights):
    """Compute expected targets by repeatedly capping sources over their limit and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[source] for source in uncapped
        )
        over_limit = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if scale * source_weights[source] > 3 * sizes[source]
        }
        if not over_limit:
            return capped | {
                source: scale * source_weights[source] for source in uncapped
            }
        capped |= over_limit


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    df = make_corpus(
        spark, {None: [1], "a": [1], "B": [1], "\U0001f600": [1], "￮": [1]}
    )
    expected = [("B", 5.0), ("a", 2.0), ("￮", 1.0), ("\U0001f600", 5.0), (None, 2.0)]
    assert_rows(cyclic_weights(df, [5, 2, 1]), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, either_plan):
    # Of 1,000 words, a's share of 385 is capped at 30, then b's share of 242.5 at 180. The other 790 are split 1:5.
    df = make_corpus(
        spark, {"a": [4, 6], "b": [20, 40, 0], "c": [11] * 30, None: [100] * 6}
    )
    plan_df = plan_mix(df, cyclic_weights(df, [5, 2, 1]))
    assert_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken"),
        [
            ("a", 10, 30.0, 30),
            ("b", 60, 180.0, 180),
            ("c", 330, 790 / 6, 132),
            (None, 600, 790 * 5 / 6, 658),
        ],
    )
    assert sorted(row.taken for row in plan_df.where("source IS NULL").collect()) == [
        100
    ] * 5 + [158]


def test_source_mix_meets_targets_without_python_udfs(spark, data):
    rows = stored_rows(data, "documents")
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    plan_df = queries.source_mix(spark, data)
    plan_pdf = plan_df.toPandas().sort_values("doc_id")
    assert plan_pdf["size"].tolist() == [len(split_words(row["text"])) for row in rows]
    assert plan_pdf.groupby("source")["target"].max().to_dict() == pytest.approx(
        targets
    )
    assert plan_pdf.groupby("source")["taken"].sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
    assert plan_pdf["taken"].between(0, 3 * plan_pdf["size"]).all()
    assert "Python" not in get_query_plan(plan_df) and "Arrow" not in get_query_plan(
        plan_df
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    df = make_corpus(spark, {"a": [7] * 200, "b": [7] * 50})
    weights_df = weights(spark, a=1.0, b=1.0)
    baseline = collect_sorted_rows(plan_mix(df, weights_df))
    assert (
        baseline
        == collect_sorted_rows(plan_mix(df.repartition(5), weights_df))
        != collect_sorted_rows(plan_mix(df, weights_df, MixConfig(seed=1)))
    )


def test_mix_repeats_documents_and_truncates_last_at_word_boundary(spark):
    df = make_corpus(spark, {"small": [5], "long": [30_000], "unweighted": [9]})
    mixed_rows = mix_documents(
        df, weights(spark, small=1.0, long=1.0), MixConfig(share=0.5)
    ).collect()
    assert [row.text for row in mixed_rows if row.source == "small"] == [
        generate_text(5, 0)
    ] * 3
    (truncated,) = (row.text for row in mixed_rows if row.source != "small")
    assert (
        len(split_words(truncated)) == 15_007 - 15
        and generate_text(30_000, 1).startswith(truncated)
        and truncated == truncated.strip()
    )


def test_word_counts_split_edge_case_texts_on_ascii_whitespace(spark):
    plan_df = plan_mix(documents(spark, EDGE_CASE_TEXTS), weights(spark, web=1.0))
    sizes = [len(split_words(text)) for text in EDGE_CASE_TEXTS]
    assert_rows(
        plan_df.select("doc_id", "size", "taken"), zip(range(len(sizes)), sizes, sizes)
    )


def test_mix_handles_duplicate_rows_nulls_and_extra_columns(spark):
    df = make_edge_case_documents(spark)
    mixed_df = mix_documents(df, cyclic_weights(df, [1]))
    assert mixed_df.columns == df.columns
    assert_rows(mixed_df, df.where("text IS NOT NULL").collect())


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_yields_empty_mix(spark, texts):
    df = documents(spark, texts)
    assert_rows(
        plan_mix(df, cyclic_weights(df, [1])),
        [(n, 0, 0, 0.0, 0, "web") for n in range(len(texts))],
    )
    assert mix_documents(df, cyclic_weights(df, [1])).isEmpty()

"""Tests for SetSketch, connected components and near-duplicate clustering, compared against brute force."""

import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortloom.llm import near_duplicates, queries, setsketch
from cohortloom.llm.components import connected_components
from cohortloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cohortloom.llm.shingles import SimilarityConfig
from cohortloom.llm.workspace import Workspace
from cohortloom.sources.literals import literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    make_edge_case_documents,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, width):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            - {()}
        )
    inverted_index, labels = defaultdict(list), list(range(len(texts)))
    for doc_id, shingles in enumerate(shingle_sets):
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_label, max_label = sorted([labels[doc_id], labels[other_id]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def build_sketches(*sets, size=240):
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    return setsketch.compute_sketches(np.concatenate(sets), set_ids, len(sets), size)


def random_elements(count, seed):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(3000, 0)
    singleton, small, large, union, empty = build_sketches(
        elements[:1], elements[1:40], elements[20:], elements, elements[:0]
    )
    assert (setsketch.merge(setsketch.merge(singleton, small), large) == union).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("shared", "only_first", "only_second"), [(8, 1, 1), (800, 200, 0), (100, 300, 600)]
)
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_minhash(
    shared, only_first, only_second
):
    union_size = shared + only_first + only_second
    num_trials = 200
    samples = [random_elements(union_size, seed) for seed in range(num_trials)]
    first = build_sketches(*(sample[: shared + only_first] for sample in samples))
    second = build_sketches(*(sample[only_first:] for sample in samples))
    sizes = np.full(num_trials, shared + only_first), np.full(
        num_trials, shared + only_second
    )
    estimates = setsketch.estimate_jaccard(first, second, *sizes)
    true_jaccard = shared / union_size
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (first == second).mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(true_jaccard * (1 - true_jaccard) / 240)


@pytest.mark.parametrize("block_links", [120, 1000])
def test_connected_components_handles_long_chain_star_and_self_loop(spark, block_links):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (-5, -5),
        (-7, -6),
        (-6, -7),
    ]
    with Workspace(spark) as workspace:
        components_df = connected_components(
            literal_table(spark, edges, "key long, other long"), workspace, block_links
        )
        members = {0: range(1, 100), 200: [*range(201, 400), 999], -7: [-6]}
        assert_rows(
            components_df,
            [(key, min_key) for min_key, keys in members.items() for key in keys],
        )


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force_with_skewed_buckets(spark, width):
    original = generate_text(200, "original")
    passage = generate_text(150, "passage")
    variants = [
        apply_random_edits(original, 2 + seed % (44 // width), seed)
        for seed in range(120)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(10 + seed, seed)}" for seed in range(40)
    ]
    chain = [generate_text(300, "chain")]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], 24 // width, 1000 + seed))
    texts = [
        *variants,
        *shared_prefix_texts,
        *chain,
        *[original.upper(), original] * 20,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(2).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=width), block_rows=2
    )
    assert_rows(clusters_df, brute_force_clusters(texts, width))


def test_tiled_comparison_finds_edges_missed_by_leader_pass(spark, monkeypatch):
    original = generate_text(200, "original")
    texts = [
        apply_random_edits(original, 16, "leader"),
        *(apply_random_edits(original, 4, seed) for seed in range(40)),
    ]
    config = SimilarityConfig(shingle_words=2, bands=4, band_registers=1)
    empty_edges_df = literal_table(spark, [], near_duplicates.EDGE_SCHEMA)
    monkeypatch.setattr(near_duplicates, "_links_to_leaders", lambda *_: empty_edges_df)
    clusters_df = cluster_near_duplicates(documents(spark, texts), config, block_rows=1)
    assert_rows(clusters_df, brute_force_clusters(texts, 2))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (101, 81, 101, 80))
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert_rows(
        clusters_df,
        [(0, 100, 0, True), (1, 80, 0, False), (2, 100, 2, True), (3, 79, 3, True)],
    )


def test_drops_duplicate_rows_and_preserves_columns(spark):
    df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(deduplicated_df, set(df.collect()))


def test_clustering_supports_string_and_null_ids(spark):
    rows = [
        ("b", "same text"),
        (None, "same text"),
        ("a", "Same text"),
        ("a", "Same text"),
        ("c", None),
    ]
    clusters_df = cluster_near_duplicates(
        literal_table(spark, rows, "doc_id string, text string")
    )
    duplicates = [(doc_id, 1, "a", False) for doc_id in ("a", "b", None)]
    assert_rows(clusters_df, [("a", 1, "a", True), *duplicates, ("c", 0, "c", True)])


def test_empty_input_yields_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_report_matches_brute_force(spark, data):
    texts = [row["text"] for row in stored_rows(data, "documents")]
    assert_rows(
        queries.near_duplicate_report(spark, data), brute_force_clusters(texts, 2)
    )

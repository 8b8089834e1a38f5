"""Test the generic operators against brute-force references on inputs skewed by one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from cohortloom.operators import histograms, reshape, shuffling, sizing
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.order_statistics import exact_quantiles, most_frequent
from cohortloom.operators.reshape import Feature
from cohortloom.operators.running import running_totals
from cohortloom.sources.literals import literal_table
from tests.building import force_skew_handling
from tests.comparing import assert_rows, get_query_plan, collect_sorted_rows

QUANTILES = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = (
        ["hot"] * 300
        + [None] * 60
        + ["single", "pair", "pair"]
        + [f"k{i % 9}" for i in range(60)]
    )
    rows = [
        (key, rng.choice([rng.random(), float(rng.randint(-2, 2))])) for key in keys
    ]
    rows += [("hot", None), ("only_nulls", None)] + [("copies", 0.1)] * 50
    rng.shuffle(rows)
    return rows


def reference_quantiles(rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return [
        (key, *np.quantile(values, list(QUANTILES.values())).tolist())
        for key, values in groups.items()
    ]


def test_quantiles_are_exact(spark, skewed, either_plan):
    df = literal_table(spark, skewed, "key string, value double")
    assert_rows(
        exact_quantiles(df, ["key"], "value", QUANTILES), reference_quantiles(skewed)
    )


def test_quantiles_avoid_collect_list_when_hot_keys_may_be_missed(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_HOT_KEYS", 1)
    with force_skew_handling(spark):
        actual_df = exact_quantiles(
            literal_table(spark, skewed, "key string, value double"),
            ["key"],
            "value",
            QUANTILES,
        )
        assert "collect_list" not in get_query_plan(actual_df)
        assert_rows(actual_df, reference_quantiles(skewed))


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, 70.0),
        (1, 60.0),
        (1, 70.0),
        (1, 60.0),
        (1, 50.0),
        (2, None),
        (2, None),
        (2, 65.0),
        (3, None),
    ]
    df = literal_table(spark, rows, "key int, value double")
    assert_rows(
        most_frequent(df, ["key"], "value", "mode"), [(1, 60.0), (2, 65.0), (3, None)]
    )


def test_running_totals_match_sequential_sum(spark, skewed, either_plan):
    rows = [(key, position, position % 5) for position, (key, _) in enumerate(skewed)]
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in reversed(rows) if row[0] == key]
        running_sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(group, running_sums)
        ]
    df = literal_table(spark, rows, "key string, position int, amount int")
    assert_rows(running_totals(df, ["key"], [desc("position")], ["amount"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_plan, how):
    df = literal_table(spark, skewed, "key string, value double")
    lookup_df = literal_table(
        spark,
        [("hot", 1), ("pair", 2), ("unused", 3), (None, 4)],
        "key string, label int",
    )
    assert_rows(
        join_lookup(df, lookup_df, "key", how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    with force_skew_handling(spark):
        assert "BroadcastHashJoin" not in get_query_plan(
            join_lookup(df, lookup_df, "id")
        )
        spark.conf.set(sizing.SMALL_INPUT_SETTING, str(sizing.SMALL_INPUT_BYTES))
        assert "BroadcastHashJoin" in get_query_plan(join_lookup(df, lookup_df, "id"))
        assert "BroadcastHashJoin" not in get_query_plan(
            join_lookup(df, spark.range(1_000_000), "id")
        )


def test_input_of_unknown_size_is_not_small(spark):
    assert not sizing.is_small(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    )


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(spark):
    df = spark.range(0, 6400, numPartitions=32).select(lit(1).alias("key"))
    with force_skew_handling(spark):
        joined_df = join_lookup(
            df, literal_table(spark, [(1, "a")], "key int, label string"), "key"
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 6400 and max(partition_sizes.values()) < 6400 / 3


def patients(spark, num_partitions=4):
    return spark.range(0, 1003, numPartitions=num_partitions).withColumn(
        "outcome", (col("id") % 7 == 0).cast("int")
    )


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, either_plan):
    split = collect_sorted_rows(
        shuffling.stratified_split(patients(spark), "id", "outcome", 0.2, seed=42)
    )
    sizes = Counter(row[1:] for row in split)
    assert sizes == {
        (0, "train"): 687,
        (0, "test"): 172,
        (1, "train"): 115,
        (1, "test"): 29,
    }
    assert 400 < np.mean([key for key, _, subset in split if subset == "test"]) < 600
    reordered_df = patients(spark, 3).orderBy(desc("id"))
    assert (
        collect_sorted_rows(
            shuffling.stratified_split(reordered_df, "id", "outcome", 0.2, seed=42)
        )
        == split
    )
    assert (
        collect_sorted_rows(
            shuffling.stratified_split(reordered_df, "id", "outcome", 0.2, seed=43)
        )
        != split
    )


def test_folds_are_balanced_within_each_outcome(spark):
    sizes = Counter(
        row[1:]
        for row in collect_sorted_rows(
            shuffling.stratified_folds(patients(spark), "id", "outcome", 5, seed=1)
        )
    )
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [171, 172, 172, 172, 172]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [28, 29, 29, 29, 29]


def test_permuted_column_preserves_values_and_is_uncorrelated(spark, monkeypatch):
    monkeypatch.setattr(shuffling, "ROWS_PER_CYCLE", 100)
    original, _, permuted = zip(
        *collect_sorted_rows(
            shuffling.with_permuted_column(
                patients(spark), "id", col("id"), "given", 1003, seed=3
            )
        )
    )
    assert sorted(permuted) == sorted(original)
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.1


def test_fixed_width_histogram_covers_min_to_max(spark):
    rows = [
        ("a", "x", -1.5),
        ("a", "y", 0.99),
        ("a", "y", 1.0),
        ("a", "x", 10.0),
        ("b", "x", 7.0),
        ("b", "x", None),
    ]
    df = literal_table(spark, rows, "scale string, series string, value double")
    bins_df = histograms.fixed_width_histogram(
        df, col("value"), 3, ["scale"], ["series"]
    )
    assert_rows(
        bins_df,
        [
            ("a", "x", -2, 1),
            ("a", "y", -2, 1),
            ("a", "y", 1, 1),
            ("a", "x", 10, 1),
            ("b", "x", 7, 1),
        ],
    )


def test_range_histogram_last_bin_includes_upper_bound(spark):
    df = literal_table(
        spark,
        [("a", 0.0), ("a", 0.5), ("a", 1.0), ("b", 3.0)],
        "key string, value double",
    )
    bins_df = histograms.range_histogram(df, ["key"], "value", 2, "n")
    assert_rows(
        bins_df, [("a", 0, 0.0, 1.0, 1), ("a", 1, 0.0, 1.0, 2), ("b", 0, 3.0, 3.0, 1)]
    )


def test_ambiguous_column_names_get_numeric_suffixes():
    assert reshape.deduplicate_column_names(
        ["A", "a", "", "ID", "a#2"], taken=["id"]
    ) == ["A", "a#2", "#2", "ID#2", "a#2#2"]


def test_sparse_vectors_contain_exactly_the_selected_features(spark):
    rows = [(0, "lab", "b", 1 / 3), (0, "med", "a", 1.0), (0, "dx", "a", 1.0)]
    cells_df = literal_table(
        spark, rows, "id long, block string, feature string, value double"
    )
    features = [Feature("med", "a"), Feature("med", "unseen"), Feature("lab", "b")]
    vectors = dict(
        reshape.sparse_vectors(
            cells_df, spark.range(2), "id", features, "vector"
        ).collect()
    )
    assert vectors == {0: SparseVector(3, {0: 1.0, 2: 1 / 3}), 1: SparseVector(3, {})}


def test_list_features_handles_large_feature_sets(spark):
    cells_df = spark.range(60_000).select(
        lit("dx").alias("block"), col("id").cast("string").alias("feature")
    )
    assert reshape.list_features(cells_df) == sorted(
        Feature("dx", str(i)) for i in range(60_000)
    )

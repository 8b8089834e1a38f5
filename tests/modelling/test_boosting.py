"""Compare sparse gradient boosting and random forests with Spark ML on synthetic patient data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from cohortloom.learning import boosting, forest, models, search, trees
from cohortloom.learning.bins import BinnedRows, find_bins
from cohortloom.learning.inputs import FeatureSet
from cohortloom.learning.models import LEARNERS, fit
from cohortloom.operators.reshape import Feature, columns_to_cells, sparse_rows
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import materialize
from tests.comparing import pairwise_auc

INPUTS = FeatureSet("made_up", ("signal", "centred", "flag", "rare", "constant"))
FAST_LEARNER = LEARNERS["boosted"].using(maxIter=3)


@pytest.fixture(scope="module")
def table(spark):
    rng, n_patients = np.random.default_rng(5), 16_000
    signal = rng.normal(100, 15, n_patients)
    centred = rng.normal(size=n_patients).round(1)
    flag = rng.integers(2, size=n_patients)
    rare = rng.random(n_patients) < 0.02
    risk = 1 / (1 + np.exp(2.5 - (signal - 100) / 10 - flag * centred - 2 * rare))
    columns = {
        "patient_num": np.arange(n_patients),
        "outcome": (rng.random(n_patients) < risk).astype("int32"),
        "signal": np.where(rng.random(n_patients) < 0.3, np.nan, signal),
        "centred": centred,
        "flag": flag.astype("int32"),
        "rare": rare.astype("int32"),
        "constant": 0.1,
        "fold": np.arange(n_patients) % 3 + 1,
    }
    return materialize(spark.createDataFrame(pd.DataFrame(columns)))


@pytest.fixture
def shared_passes(monkeypatch):
    """Record the number of models fitted per `boost` call, and fail if Spark ML's dense fit is used."""
    model_counts, original_boost = [], boosting.boost
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *_: pytest.fail("trees were fitted on dense rows")
    )
    monkeypatch.setattr(
        boosting,
        "boost",
        lambda problems: model_counts.append(len(problems)) or original_boost(problems),
    )
    return model_counts


def predict_probabilities(model, df):
    return model.score(df).orderBy("patient_num").toPandas()["probability"].to_numpy()


@pytest.mark.parametrize(
    ("patients", "settings"),
    [
        (16_000, dict(maxIter=4, maxDepth=4)),
        (900, dict(stepSize=0.4)),
        (900, dict(maxIter=3, validationShare=0)),
    ],
)
def test_sparse_boosting_matches_spark_ml(table, monkeypatch, patients, settings):
    learner = LEARNERS["boosted"].using(**settings)
    train_df = table.where(f"patient_num < {patients}")
    actual = fit(learner, train_df, INPUTS)
    monkeypatch.setattr(models, "MAX_LEVEL_TOTALS", 0)
    expected = fit(learner, train_df, INPUTS)
    assert actual.classifier.treeWeights == expected.classifier.treeWeights
    np.testing.assert_allclose(
        predict_probabilities(actual, table),
        predict_probabilities(expected, table),
        atol=1e-9,
    )
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-9)


def test_subsampled_boosting_is_independent_of_partitioning(
    spark, table, monkeypatch, shared_passes
):
    monkeypatch.setattr(models, "MIN_VALUES_PER_TASK", 300_000)
    learner = FAST_LEARNER.using(
        maxDepth=3, subsamplingRate=0.5, featureSubsetStrategy="0.8", validationShare=0
    )
    expected = predict_probabilities(fit(learner, table, INPUTS), table)
    assert (
        pairwise_auc(
            table.orderBy("patient_num").toPandas()["outcome"][:2000],
            pd.Series(expected[:2000]),
        )
        > 0.7
    )
    assert (
        predict_probabilities(
            fit(learner.using(subsamplingRate=1.0), table, INPUTS), table
        )
        != expected
    ).all()
    overrides = dict(
        MIN_ROWS_PER_TASK=2000,
        BLOCK_ROWS=300,
        PENDING_LEVELS=1,
        UPDATES_PER_CHECKPOINT=2,
    )
    for name, value in (overrides | {"COLLECTED_TOTALS": 1}).items():
        monkeypatch.setattr(boosting, name, value)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    np.testing.assert_array_equal(
        predict_probabilities(fit(learner, table, INPUTS), table), expected
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_sparse_rows_are_complete_across_batch_boundaries(spark):
    names = ["c", "a", "b"]
    wide_df = spark.range(9000).selectExpr(
        "id", *(f"id + {offset} AS {name}" for offset, name in enumerate(names))
    )
    cells_df = columns_to_cells(wide_df, "id", "lab", sorted(names))
    features = [Feature("lab", name) for name in names]
    actual = sorted(
        map(tuple, sparse_rows(cells_df, spark.range(9001), "id", features).collect())
    )
    assert actual == [
        *((row, [0, 1, 2], [row, row + 1, row + 2]) for row in range(9000)),
        (9000, [], []),
    ]


def test_trials_with_different_depths_share_training_passes(table, shared_passes):
    learners = [FAST_LEARNER, FAST_LEARNER.using(maxDepth=4)]
    train_df = table.where("fold = 1")
    validation_df = table.where("fold = 2")
    trials = search.run_trials(learners, train_df, validation_df, INPUTS, seed=1)
    (standalone_trial,) = search.run_trials(
        learners[1:], train_df, validation_df, INPUTS, seed=1
    )
    assert shared_passes == [2, 1] and trials[1][1:] == standalone_trial[1:]


def test_missing_values_are_skipped_and_small_trees_avoid_dense_columns(
    spark, monkeypatch
):
    values = [[-100.0]] * 900 + [[]] * 40 + [[5.0]] * 60
    positions = [[0] * len(row) for row in values]
    ids = np.arange(len(values))
    patients_df = spark.createDataFrame(
        pa.table(dict(id=ids, outcome=ids % 2, positions=positions, values=values))
    )
    bins = find_bins(
        patients_df,
        patients_df.select("id"),
        len(ids),
        [1.0, 1.0],
        features=1,
        max_bins=8,
        seed=1,
    )
    binned_rows = BinnedRows.of(bins, pa.array(positions), pa.array(values))
    assert binned_rows.members.tolist() == list(range(900, 1000))
    tree = trees.Tree.leaves(np.ones((3, 1)))
    for node, slot in ((0, 0), (2, 1)):
        tree = tree.split(
            np.array([node]), np.array([slot]), np.ones(1), np.ones((3, 2))
        )
    monkeypatch.setattr(
        BinnedRows, "columns", lambda *_: pytest.fail("dense columns were built")
    )
    assert (
        next(trees.predict_leaves([tree], binned_rows)).tolist()
        == [1] * 900 + [3] * 40 + [4] * 60
    )


def fit_sparse_forest(monkeypatch, learner, train_df):
    monkeypatch.setattr(models, "MIN_VALUES_PER_TASK", 100_000)
    monkeypatch.setattr(
        RandomForestClassifier,
        "_fit",
        lambda *_: pytest.fail("trees were fitted on dense rows"),
    )
    return fit(learner, train_df, INPUTS)


def test_sparse_forest_matches_spark_ml_without_sampling(table, monkeypatch):
    settings = dict(
        numTrees=2,
        maxDepth=6,
        minInstancesPerNode=40,
        bootstrap=False,
        featureSubsetStrategy="all",
    )
    learner = LEARNERS["forest"].using(**settings)
    train_df = table.where("patient_num < 9000")
    expected = fit(learner, train_df, INPUTS)
    actual = fit_sparse_forest(monkeypatch, learner, train_df)
    assert actual.classifier.totalNumNodes == expected.classifier.totalNumNodes
    np.testing.assert_allclose(
        predict_probabilities(actual, table),
        predict_probabilities(expected, table),
        atol=1e-9,
    )
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-9)


def test_sampled_forest_approximates_spark_ml_and_is_independent_of_partitioning(
    spark, table, monkeypatch, tmp_path
):
    # Use 600 trees: with 200, even two Spark ML forests differ by 0.01.
    learner = LEARNERS["forest"].using(numTrees=600, maxDepth=5)
    dense_scores = predict_probabilities(fit(learner, table, INPUTS), table)
    sparse_scores = predict_probabilities(
        fit_sparse_forest(monkeypatch, learner, table), table
    )
    assert np.abs(sparse_scores - dense_scores).mean() < 0.01
    monkeypatch.setattr(forest, "MIN_ROWS_PER_TASK", 4000)
    fit(learner, table, INPUTS).save(Location(spark, tmp_path / "model"))
    reloaded = models.RiskModel.load(Location(spark, tmp_path / "model"))
    np.testing.assert_array_equal(predict_probabilities(reloaded, table), sparse_scores)

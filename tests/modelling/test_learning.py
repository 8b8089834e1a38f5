"""Tests for model training and explanations on a small synthetic population with known risk."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortloom.learning import explanations, search, shapley
from cohortloom.learning.inputs import (
    FeatureSet,
    compute_scaling_stats,
    assemble_sparse_vectors,
)
from cohortloom.learning.models import LEARNERS, Learner, RiskModel, fit
from cohortloom.operators.reshape import Feature, columns_to_cells
from cohortloom.sources.formats import MissingColumnsError
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import materialize
from tests.comparing import fit_reference_logistic, pairwise_auc, collect_sorted_rows

INPUTS = FeatureSet("made_up", ("signal", "flag", "noise", "constant", "absent"))
SMALL_BOOSTED_LEARNER = Learner(
    "boosted",
    dict(maxIter=4, maxDepth=3, stepSize=0.25, maxBins=64, minInstancesPerNode=10),
)


@pytest.fixture(scope="module")
def people():
    rng, n_patients = np.random.default_rng(3), 900
    signal = rng.normal(100, 15, n_patients)
    flag = rng.integers(2, size=n_patients)
    risk = 1 / (1 + np.exp(2.5 - (signal - 100) / 10 - 2 * flag))
    return pd.DataFrame(
        {
            "patient_num": np.arange(n_patients),
            "outcome": (rng.random(n_patients) < risk).astype("int32"),
            "signal": np.where(rng.random(n_patients) < 0.1, np.nan, signal),
            "flag": flag.astype("int32"),
            "noise": rng.normal(size=n_patients),
            "constant": 0.1,
            "absent": np.nan,
        }
    )


@pytest.fixture(scope="module")
def table(spark, people):
    return materialize(spark.createDataFrame(people))


@pytest.fixture(scope="module")
def boosted(table):
    return fit(SMALL_BOOSTED_LEARNER, table.where("patient_num < 600"), INPUTS)


def standardised(people):
    features = people[list(INPUTS.features)].astype(float).assign(constant=0.0)
    for name in ("signal", "noise"):
        features[name] = (features[name] - features[name].mean()) / features[name].std(
            ddof=0
        )
    return features.fillna(0).to_numpy()


@pytest.mark.parametrize("c", [1.0, 0.01])
def test_logistic_coefficients_match_reference_solver(spark, table, people, c):
    odds_ratios = explanations.compute_odds_ratios(
        spark, fit(LEARNERS["logistic"].using(c=c), table, INPUTS)
    ).toPandas()
    assert odds_ratios["feature"].tolist() == [*INPUTS.features, "intercept"]
    expected = fit_reference_logistic(
        standardised(people), people["outcome"].to_numpy(), c
    )
    np.testing.assert_allclose(odds_ratios["coefficient"], expected, atol=1e-4)
    assert odds_ratios["odds_ratio"][3:5].tolist() == [1.0, 1.0]


def test_linear_contributions_are_centred_and_ranked_by_magnitude(table, people):
    model = fit(LEARNERS["logistic"], table, INPUTS)
    ranked_df = explanations.rank_contributions(
        explanations.compute_linear_contributions(model, table), INPUTS.features
    )
    ranked_pdf = ranked_df.toPandas()
    features = standardised(people)
    actual = ranked_pdf.pivot(
        index="patient_num", columns="feature", values="contribution"
    )[list(INPUTS.features)]
    np.testing.assert_allclose(
        actual,
        (features - features.mean(axis=0)) * model.classifier.coefficients.values,
        atol=1e-12,
    )
    by_magnitude = ranked_pdf.assign(
        size=-ranked_pdf["contribution"].abs()
    ).sort_values(["patient_num", "size", "feature"])
    assert by_magnitude["contribution_rank"].tolist() == [1, 2, 3, 4, 5] * len(people)


@pytest.mark.parametrize(
    "learner",
    [SMALL_BOOSTED_LEARNER, LEARNERS["forest"], LEARNERS["logistic"]],
    ids=lambda learner: learner.kind,
)
def test_model_predicts_holdout_and_round_trips_through_save_and_load(
    spark, table, tmp_path, learner
):
    model = fit(learner, table.where("patient_num < 600"), INPUTS)
    holdout_df = table.where("patient_num >= 600")
    scores = model.score(holdout_df).toPandas()
    assert scores["probability"].between(0, 1).all()
    assert pairwise_auc(scores["outcome"], scores["probability"]) > 0.75
    model.save(Location(spark, tmp_path / "model"))
    reloaded = RiskModel.load(Location(spark, tmp_path / "model"))
    assert (reloaded.learner, reloaded.inputs) == (learner, INPUTS)
    assert collect_sorted_rows(reloaded.score(holdout_df)) == collect_sorted_rows(
        model.score(holdout_df)
    )


def test_fit_is_independent_of_partitioning_and_row_order(table, boosted):
    refitted = fit(
        SMALL_BOOSTED_LEARNER,
        table.where("patient_num < 600").repartition(5).sortWithinPartitions("noise"),
        INPUTS,
    )
    assert collect_sorted_rows(refitted.score(table)) == collect_sorted_rows(
        boosted.score(table)
    )


@pytest.mark.parametrize("kind", LEARNERS)
def test_single_class_model_returns_probabilities(spark, table, tmp_path, kind):
    fit(LEARNERS[kind], table.where("outcome = 0"), INPUTS).save(
        Location(spark, tmp_path / "model")
    )
    model = RiskModel.load(Location(spark, tmp_path / "model"))
    assert model.score(table).agg(F.max("probability")).first()[0] < 0.5
    assert explanations.compute_odds_ratios(spark, model).isEmpty()


def test_scoring_fails_on_a_missing_feature(table, boosted):
    with pytest.raises(MissingColumnsError, match="noise"):
        boosted.score(table.drop("noise"))


def test_permutation_importance_identifies_informative_features(table, boosted):
    report_df = explanations.build_importance_report(
        boosted, table.where("patient_num >= 600"), seed=1
    )
    rows_by_feature = {row.feature: row for row in report_df.collect()}
    assert sum(row.importance for row in rows_by_feature.values()) == pytest.approx(1)
    assert (
        rows_by_feature["signal"].auc_drop > 0.1
        and abs(rows_by_feature["noise"].auc_drop) < 0.05
    )
    assert (
        rows_by_feature["constant"][1:]
        == rows_by_feature["absent"][1:]
        == (0.0, False, 0.0)
    )
    single_class_report_df = explanations.build_importance_report(
        boosted, table.where("outcome = 0"), seed=1
    )
    assert {row.auc_drop for row in single_class_report_df.collect()} == {None}


@pytest.mark.parametrize("patterns_per_pass", [60, 1_000_000])
def test_tree_contributions_match_brute_force_shapley_values(
    spark, table, people, boosted, tmp_path, monkeypatch, patterns_per_pass
):
    monkeypatch.setattr(shapley, "PATTERNS_PER_PASS", patterns_per_pass)
    names = INPUTS.features
    background = people.head(40)
    foreground = pd.concat([people.tail(3), people[people["signal"].isna()].head(1)])
    coalitions = [
        frozenset(members)
        for size in range(len(names) + 1)
        for members in combinations(names, size)
    ]
    hybrid_samples = pd.concat(
        background.assign(
            owner=patient.patient_num,
            coalition=coalition_id,
            **{n: getattr(patient, n) for n in members},
        )
        for patient in foreground.itertuples()
        for coalition_id, members in enumerate(coalitions)
    )
    scores = boosted.score(spark.createDataFrame(hybrid_samples)).toPandas()
    log_odds = np.log(scores["probability"] / (1 - scores["probability"]))
    mean_log_odds = log_odds.groupby([scores["owner"], scores["coalition"]]).mean()

    def compute_shapley_value(patient_num, name):
        return sum(
            (
                mean_log_odds[patient_num, coalitions.index(coalition | {name})]
                - mean_log_odds[patient_num, coalitions.index(coalition)]
            )
            / (len(names) * math.comb(len(names) - 1, len(coalition)))
            for coalition in coalitions
            if name not in coalition
        )

    model_dir = Location(spark, tmp_path / "model")
    boosted.save(model_dir)
    populations = table.where("patient_num < 40"), spark.createDataFrame(foreground)
    actual = shapley.compute_tree_contributions(
        boosted, model_dir, *populations
    ).collect()
    assert sorted(row.patient_num for row in actual) == sorted(
        foreground["patient_num"]
    )
    for patient_num, contributions, base_value in actual:
        assert base_value == pytest.approx(mean_log_odds[patient_num, 0])
        np.testing.assert_allclose(
            contributions,
            [compute_shapley_value(patient_num, name) for name in names],
            atol=1e-9,
        )


def test_tree_contributions_support_deep_trees(spark, tmp_path):
    rng = np.random.default_rng(4)
    feature_set = FeatureSet("wide", tuple(f"x{i}" for i in range(30)))
    features = pd.DataFrame(rng.random((1500, 30)), columns=feature_set.features)
    train_df = spark.createDataFrame(
        features.assign(patient_num=range(1500), outcome=rng.integers(2, size=1500))
    )
    model = fit(Learner("boosted", dict(maxIter=2, maxDepth=14)), train_df, feature_set)
    model_dir = Location(spark, tmp_path / "model")
    model.save(model_dir)
    assert (
        max(len(leaf.features) for leaf in shapley.read_leaves(model, model_dir)) > 10
    )
    contributions_df = shapley.compute_tree_contributions(
        model, model_dir, train_df, train_df
    )
    joined_pdf = contributions_df.join(model.score(train_df), "patient_num").toPandas()
    log_odds = np.log(joined_pdf["probability"] / (1 - joined_pdf["probability"]))
    np.testing.assert_allclose(
        joined_pdf["base_value"] + joined_pdf["contributions"].map(sum),
        log_odds,
        atol=1e-9,
    )


def test_constant_column_across_partitions_gets_unit_scale(spark):
    constant_df = materialize(
        spark.range(0, 12, numPartitions=4).select(lit(24.3).alias("bmi"))
    )
    assert compute_scaling_stats(constant_df, ["bmi"]) == {"bmi": (24.3, 1.0)}


def test_boosting_stops_early_when_validation_loss_plateaus(table):
    learner = LEARNERS["boosted"]
    model = fit(learner, table, INPUTS)
    assert (
        3 < model.classifier.getNumTrees < learner.settings["maxIter"] / 2
        and model.n_train == 900
    )
    assert (
        fit(learner, table, FeatureSet("noise", ("noise",))).classifier.getNumTrees
        < model.classifier.getNumTrees
    )
    single_positive_df = (
        table.where("outcome = 0").limit(20).union(table.where("outcome = 1").limit(1))
    )
    assert (
        fit(learner, materialize(single_positive_df), INPUTS).classifier.getNumTrees
        == 1
    )


def test_linear_model_matches_between_long_and_wide_formats(spark, table, tmp_path):
    lab_columns = [name for name in INPUTS.features if name != "flag"]
    cells_df = columns_to_cells(table, "patient_num", "lab", lab_columns)
    cells_df = cells_df.union(
        columns_to_cells(table.where("flag = 1"), "patient_num", "dx", ["flag"])
    )
    features = [
        Feature("lab" if name in lab_columns else "dx", name)
        for name in INPUTS.features
    ]
    feature_set = FeatureSet.of_cells("all", features).standardised_on(cells_df)
    model = fit(
        LEARNERS["logistic"],
        assemble_sparse_vectors(
            feature_set, table.select("patient_num", "outcome"), cells_df
        ),
        feature_set,
    )
    expected = fit(
        LEARNERS["logistic"], table, INPUTS
    ).classifier.coefficients.toArray()
    np.testing.assert_allclose(
        model.classifier.coefficients.toArray(), expected, atol=1e-5
    )
    model.save(Location(spark, tmp_path / "model"))
    assert RiskModel.load(Location(spark, tmp_path / "model")).inputs == feature_set


@pytest.mark.parametrize("kind", LEARNERS)
def test_search_candidates_are_deterministic_distinct_and_valid(spark, kind):
    candidates = search.candidates(LEARNERS[kind], 10, seed=42)
    assert candidates == search.candidates(LEARNERS[kind], 10, seed=42)
    assert len({str(learner.settings) for learner in candidates}) == 10
    assert all(learner.estimator(rows=100, seed=1) for learner in candidates)


def test_select_best_trial_breaks_ties_by_earliest_trial():
    trials = [
        search.Trial(number, SMALL_BOOSTED_LEARNER, tp, 0, 5 - tp, 0)
        for number, tp in enumerate([0, 3, 3], start=1)
    ]
    assert search.select_best_trial(trials).number == 2

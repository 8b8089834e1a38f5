"""Test evaluation metrics on edge-case scores, and check estimates with no SQL reference against brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortloom.evaluation import bootstrap
from cohortloom.plans import validation, warehouse
from cohortloom.sources.literals import literal_table
from tests.building import make_fact, run_job, force_skew_handling, visit, write_tables
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows,
    pairwise_auc,
    collect_sorted_rows,
)

METRICS = ("roc_auc", "sensitivity", "specificity", "ppv")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    """Write edge-case scores: at or near thresholds, constant, single-class, and with tied best thresholds."""
    outcomes = {1: 1, 2: 0, 3: 1, 4: 0, 5: None}
    scores = {
        "edges": {1: 0.29, 2: math.nextafter(0.29, 0), 3: 1.0, 4: 0.0, 5: 0.9, 6: 0.9},
        "beside": {
            1: 0.57,
            2: math.nextafter(0.1, 0),
            3: math.nextafter(0.5, 1),
            4: 0.98,
        },
        "constant": dict.fromkeys(outcomes, 0.5),
        "only_positives": {1: 0.2, 3: 0.99},
        "only_negatives": {2: 0.2},
        "tied_cut_offs": {1: 0.9, 2: 0.8, 3: 0.7, 4: 0.6},
        "": {1: 0.6},
        "a/b=%c": {2: 0.6},
    }
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        omop_person=[
            {"person_id": person_id, "outcome": outcome}
            for person_id, outcome in outcomes.items()
        ],
        index_visit=map(visit, range(1, 5)),
        observation_fact=[
            make_fact(1, "ICD10CM:E11", "2017-03-31 23:00"),
            make_fact(3, "ICD10CM:E11", "2019-04-01"),
        ],
        risk_score=[
            {"patient_id": person_id, "model_name": model, "probability": probability}
            for model, probabilities in scores.items()
            for person_id, probability in probabilities.items()
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "confusion_metrics",
        "class_report",
        "ranking_areas",
        "roc_pr_curves",
        "best_threshold",
        "threshold_sweep",
        "probability_histogram",
        "error_classes",
        "fairness_gaps",
        "performance_by_onset",
    ],
)
def test_edge_case_scores_match_reference_sql(spark, awkward, tmp_path, name):
    assert_matches_reference_sql(run_job(name, spark, awkward, tmp_path), name, awkward)


def test_auc_and_best_threshold_match_hand_computed_values(spark, awkward):
    predicate = "model_name = 'tied_cut_offs'"
    assert_rows(
        validation.ranking_areas(spark, awkward).where(predicate),
        [("tied_cut_offs", 2, 2, 0.75, 5 / 6, 19 / 24)],
    )
    assert_rows(
        validation.best_threshold(spark, awkward).where(predicate),
        [("tied_cut_offs", 0.9, 0.5, 0.5, 1.0, 1.0)],
    )


@pytest.fixture(scope="module")
def population():
    """Return outcomes and probabilities with more distinct scores than bins and many ties at the threshold."""
    rng = np.random.default_rng(5)
    outcomes = (rng.random(1500) < 0.25).astype(int)
    probabilities = 1 / (1 + np.exp(0.7 - 1.2 * outcomes - rng.normal(size=1500)))
    probabilities[:200] = 0.5
    return outcomes, probabilities


@pytest.fixture
def scored(spark, population):
    rows = [
        ("model", int(outcome), float(probability))
        for outcome, probability in zip(*population)
    ]
    rows += [("too_few", 1, 0.9)] + [("too_few", 0, 0.1)] * 20
    return literal_table(
        spark, rows, "model_name string, outcome int, probability double"
    )


def reference_metrics(outcomes, probabilities, predictions):
    rates = (
        predictions[outcomes == 1].mean(),
        1 - predictions[outcomes == 0].mean(),
        outcomes[predictions].mean(),
    )
    return pairwise_auc(outcomes, probabilities), *rates


def test_stratified_intervals_match_row_level_bootstrap(scored, population):
    outcomes, probabilities = population
    rng = np.random.default_rng(0)
    strata = [np.flatnonzero(outcomes == outcome) for outcome in (0, 1)]
    resamples = (
        np.concatenate([rng.choice(stratum, len(stratum) // 10) for stratum in strata])
        for _ in range(5000)
    )
    draws = np.array(
        [
            reference_metrics(
                outcomes[idx], probabilities[idx], probabilities[idx] > 0.5
            )
            for idx in resamples
        ]
    )

    actual = {
        row.metric: row
        for row in bootstrap.compute_percentile_intervals(scored).collect()
    }
    assert {row.model_name for row in actual.values()} == {"model"}
    for metric, estimate, values in zip(
        METRICS,
        reference_metrics(outcomes, probabilities, probabilities > 0.5),
        draws.T,
    ):
        lower_min, lower_max, upper_min, upper_max = np.percentile(
            values, [1, 4.5, 95.5, 99]
        ).round(9)
        assert actual[metric].estimate == pytest.approx(estimate)
        assert lower_min <= round(actual[metric].lower_bound, 9) <= lower_max
        assert upper_min <= round(actual[metric].upper_bound, 9) <= upper_max


def test_mean_intervals_match_row_level_bootstrap(scored, population):
    actual = {
        (row.model_name, row.metric): row
        for row in bootstrap.compute_mean_intervals(scored).collect()
    }
    outcomes, probabilities = population
    predictions = probabilities >= actual["model", "ppv"].threshold
    resamples = np.random.default_rng(0).integers(
        len(outcomes), size=(1000, len(outcomes))
    )
    draws = np.array(
        [
            reference_metrics(outcomes[idx], probabilities[idx], predictions[idx])
            for idx in resamples
        ]
    )
    for metric, values in zip(METRICS, draws.T):
        row = actual["model", metric]
        assert row.n_draws == 1000
        assert row.mean_value == pytest.approx(values.mean(), abs=values.std() / 5)
        assert row.std_value == pytest.approx(values.std(), rel=0.12)
        assert row.upper_bound - row.lower_bound == pytest.approx(
            2 * 1.96 * row.std_value / math.sqrt(1000)
        )
    # A fraction (20/21)**21 of the resamples miss the only positive, which leaves their AUC undefined.
    assert actual["too_few", "roc_auc"].n_draws == pytest.approx(641, abs=60)


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, scored):
    baseline = collect_sorted_rows(
        bootstrap.compute_percentile_intervals(scored, draws=130)
    )
    assert (
        collect_sorted_rows(
            bootstrap.compute_percentile_intervals(scored, draws=130, seed=1)
        )
        != baseline
    )
    with force_skew_handling(spark):
        assert_rows(
            bootstrap.compute_percentile_intervals(scored.repartition(3), draws=130),
            baseline,
        )


@pytest.fixture(scope="module")
def facts(data):
    return pd.read_parquet(data / "observation_fact.parquet")


def test_approx_code_support_is_within_tolerance(spark, data, facts):
    exact = facts.groupby("concept_cd")["patient_num"].agg(["size", "nunique"])
    actual = (
        warehouse.approx_code_support(spark, data)
        .toPandas()
        .set_index("concept_cd")
        .loc[exact.index]
    )
    error = (actual["approx_patients"] - exact["nunique"]).abs()
    assert (
        actual["n_rows"].tolist() == exact["size"].tolist()
        and actual["approx_patients"].min() >= 1
    )
    assert (error <= np.maximum(0.05 * exact["nunique"], 2)).mean() > 0.99
    assert (error <= np.maximum(0.2 * exact["nunique"], 3)).all()


def test_approx_quartiles_are_within_rank_tolerance(spark, data, facts):
    lab_results = facts[
        facts["concept_cd"].str.startswith("LOINC") & facts["nval_num"].notna()
    ]
    groups = dict(
        list(
            lab_results.fillna({"units_cd": "(none)"}).groupby(
                ["concept_cd", "units_cd"]
            )["nval_num"]
        )
    )
    actual = warehouse.approx_lab_quantiles(spark, data).collect()
    assert len(actual) == len(groups)
    for code, unit, size, *quartiles in actual:
        values = groups[code, unit].to_numpy()
        assert size == len(values)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in values
            assert (values < quartile).sum() <= (probability + 0.01) * size + 1
            assert (values <= quartile).sum() >= (probability - 0.01) * size - 1

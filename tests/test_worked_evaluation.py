"""Tests for model evaluation and error analysis on eight synthetic patients, with hand-computed expected rows."""

from typing import NamedTuple

import pytest

from tests.building import (
    INDEX_TIME,
    parse_timestamp,
    concept,
    make_fact,
    run_job,
    visit,
    write_tables,
)
from tests.comparing import assert_rows

MODEL = "boosted_a"


class Patient(NamedTuple):
    onset: str | None
    outcome: int
    probability: float
    error_class: str
    race: str | None
    gender: str | None
    age: int | None
    diagnoses: int
    weight: float | None = None


# The horizon ends on 2021-06-01 at 10:00. At a height of 70 inches, the weights give BMIs of 20.1, 23.0, 23.1 and 30.1.
PATIENTS = {
    1: Patient("2018-03-31 23:59", 1, 0.98, "TP", "05", "W", 34, 1, 140),
    2: Patient("2018-04-01", 1, 0.9, "TP", "05", "W", 35, 4, 160),
    3: Patient("2019-04-01", 1, 0.5, "FN", "05", "M", 35, 2, 161),
    4: Patient("2021-06-01 10:00", 1, 0.05, "FN", "06", "M", 35, 5),
    5: Patient("2021-06-01 10:01", 0, 0.97, "FP", "05", "W", 34, 7, 210),
    6: Patient(None, 0, 0.5, "TN", "05", "M", 34, 3),
    7: Patient(None, 0, 0.1, "TN", "06", None, None, 6),
    8: Patient(None, 0, 0.91, "FP", None, "NI", 34, 0),
}
A1C_RESULTS = [
    (1, 5.69),
    (1, 5.7),
    (1, 5.7),
    (3, 6.4),
    (5, 6.45),
    (6, 6.5),
    (7, 5.0),
    (8, 6.51),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    # Lab results without a unit never count as a diagnosis, regardless of value.
    facts = [
        make_fact(patient_id, "LOINC:4548-4", value=value)
        for patient_id, value in A1C_RESULTS
    ]
    facts += [
        make_fact(2, "LOINC:4548-4", INDEX_TIME, 5.0),
        *(make_fact(n, "ICD10CM:O24.429", "2014-01-01") for n in (7, 8, 8)),
    ]
    for patient_id, patient in PATIENTS.items():
        facts += [
            make_fact(patient_id, f"ICD10CM:A0{code}")
            for code in range(patient.diagnoses)
        ]
        facts += (
            [make_fact(patient_id, "ICD10CM:E11.9", patient.onset)]
            if patient.onset
            else []
        )
        facts += [
            make_fact(patient_id, "VIT|WT", value=patient.weight),
            make_fact(patient_id, "VIT|HT", value=70.0),
        ]
    source = write_tables(
        tmp_path_factory.mktemp("errors"),
        observation_fact=facts,
        index_visit=[
            visit(patient_id, age=patient.age)
            for patient_id, patient in PATIENTS.items()
        ],
        patient_dimension=[
            {"patient_num": n, "race_cd": p.race, "gender_cd": p.gender}
            for n, p in PATIENTS.items()
        ],
        concept_dimension=[concept("VIT|HT", "\\i2b2\\Vitals\\Height\\")],
        omop_person=[
            *({"person_id": n, "outcome": p.outcome} for n, p in PATIENTS.items()),
            {"person_id": 99},
        ],
        risk_score=[score(n, MODEL, p.probability) for n, p in PATIENTS.items()]
        + [score(99, MODEL, 1.0)],
    )
    output = tmp_path_factory.mktemp("errors_output")
    return lambda job_name: run_job(job_name, spark, source, output).drop("model_name")


def score(patient_id, model_name, probability):
    return {
        "patient_id": patient_id,
        "model_name": model_name,
        "probability": probability,
    }


def test_error_classes(run):
    expected = [
        (n, p.outcome, p.probability, int("P" in p.error_class), p.error_class)
        for n, p in PATIENTS.items()
    ]
    assert_rows(run("error_classes"), expected)


def test_subgroup_metrics(run):
    assert_rows(
        run("subgroup_metrics"),
        [
            ("race_cd", "05", 5, 3, 3 / 5, 3 / 5, 2 / 3, 1 / 2, 3.5 / 6),
            ("race_cd", "UNK", 3, 1, 1 / 3, 1 / 3, 0.0, 1 / 2, 0.0),
            ("gender_cd", "W", 3, 2, 2 / 3, 1.0, 1.0, 0.0, 1 / 2),
            ("gender_cd", "M", 3, 2, 1 / 3, 0.0, 0.0, 1.0, 1 / 4),
            ("gender_cd", "UNK", 2, 0, 1 / 2, 1 / 2, None, 1 / 2, None),
            ("age_group", "0", 4, 1, 2 / 4, 3 / 4, 1.0, 1 / 3, 1.0),
            ("age_group", "1", 3, 3, 1 / 3, 1 / 3, 1 / 3, None, None),
            ("age_group", "UNK", 1, 0, 1.0, 0.0, None, 1.0, None),
        ],
    )


def test_fairness_gaps(run):
    assert_rows(
        run("fairness_gaps"),
        [("race_cd", 2, 3 / 5 - 1 / 3, 5 / 9, 2 / 3), ("gender_cd", 3, 1.0, 0.0, 1.0)],
    )


def test_collapsed_race_metrics_average_non_null_rates(run):
    # Specificity is 1 for race 06 and 0 for the unknown race; only 06 has a positive case.
    expected = [
        ("05", 5, 3, 2 / 3, 1 / 2, 3.5 / 6),
        ("collapsed", 3, 1, 0.0, 1 / 2, 0.0),
    ]
    assert_rows(run("race_metrics_collapsed"), expected)


def test_performance_by_onset_at_slice_boundaries(run):
    # 365 days count as under one year and 730 as under two, while each new period starts on April 1 (inclusive).
    assert_rows(
        run("performance_by_onset"),
        [
            ("year_1", 2, 1.0, 1.0, None, None),
            ("year_2", 1, 0.0, 0.0, None, None),
            ("year_5", 2, 0.0, 0.0, 0.0, 0.0),
            ("period_1", 1, 1.0, 1.0, None, None),
            ("period_2", 1, 1.0, 1.0, None, None),
            ("period_3", 1, 0.0, 0.0, None, None),
            ("period_5", 1, 0.0, 0.0, None, None),
            ("late_onset", 1, 0.0, None, 0.0, None),
            ("before_cutoff", 5, 4 / 5, 1.0, 2 / 3, 5 / 6),
        ],
    )


def test_hba1c_values_between_strata_are_excluded(run):
    assert_rows(
        run("a1c_strata_report"),
        [
            ("normal", 1, 0, 0, 1, 1.0, 1.0, 1.0, 1.0),
            ("prediabetic", 1, 0, 1, 0, 0.5, 1.0, 0.5, 2 / 3),
            ("high", 0, 1, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_confident_predictions_use_exclusive_thresholds(run):
    expected = [
        (1, "TP", 0.98, 1),
        (4, "FN", 0.05, 5),
        (5, "FP", 0.97, 7),
        (8, "FP", 0.91, 0),
    ]
    assert_rows(run("confident_cases"), expected)


def test_feature_count_bins_start_at_population_minimum(run):
    bins = {
        "all": {1: 3, 4: 3, 7: 1},
        "outcome_0": {3: 1, 6: 2},
        "outcome_1": {1: 2, 4: 2},
        "FP": {7: 1},
        "FN": {2: 1, 5: 1},
    }
    assert_rows(
        run("feature_count_histogram"),
        [(name, *row) for name, rows in bins.items() for row in rows.items()],
    )


def test_low_feature_crosstab(run):
    groups = {
        ("outcome", "0", 3): (0, 0, 1, 1, 1),
        ("outcome", "1", 4): (1, 2, 2, 3, 4),
        ("gender_cd", "W", 3): (1, 1, 1, 2, 2),
        ("gender_cd", "M", 3): (0, 1, 2, 2, 3),
        ("gender_cd", "UNK", 1): (0, 0, 0, 0, 0),
        ("error_class", "TP", 2): (1, 1, 1, 2, 2),
        ("error_class", "FN", 2): (0, 1, 1, 1, 2),
        ("error_class", "FP", 1): (0, 0, 0, 0, 0),
        ("error_class", "TN", 2): (0, 0, 1, 1, 1),
    }
    expected = [
        (*group, *row, size)
        for (*group, size), counts in groups.items()
        for row in enumerate(counts, 1)
    ]
    assert_rows(run("low_feature_crosstab"), expected)


def test_sparse_patient_summary_includes_only_patients_4_and_6(run):
    count_stats = (2, 0, 4.0, 2**0.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    zero_stats = (2, 0, *[0.0] * 7)
    null_stats = (0, 2, *[None] * 7)
    column_stats = {
        "dx_feature_count": count_stats,
        "total_feature_count": count_stats,
        "lab_feature_count": zero_stats,
        "med_feature_count": zero_stats,
        "outcome": (2, 0, 0.5, 0.5**0.5, 0.0, 0.25, 0.5, 0.75, 1.0),
        "age_at_encounter_date": (2, 0, 34.5, 0.5**0.5, 34.0, 34.25, 34.5, 34.75, 35.0),
        "median_diastolic_value": null_stats,
        "median_systolic_value": null_stats,
    }
    assert_rows(
        run("sparse_patient_summary"),
        [(True, name, *stats) for name, stats in column_stats.items()],
    )


def test_bmi_bins_are_shared_across_error_classes(run):
    assert_rows(
        run("bmi_by_error_class"), [("TP", 20, 2), ("FN", 23, 1), ("FP", 29, 1)]
    )


def test_false_positive_probe_preserves_duplicate_diabetes_codes(run):
    expected = [
        (5, "ICD10CM:E11.9", parse_timestamp("2021-06-01 10:01")),
        *[(8, "ICD10CM:O24.429", parse_timestamp("2014-01-01"))] * 2,
    ]
    assert_rows(run("false_positive_code_probe"), expected)


def test_classification_report_overall_and_above_97_percent_confidence(run):
    supports = {"0": 4, "1": 4, "macro": 8, "weighted": 8}
    assert_rows(
        run("class_report"),
        [
            *(("all", label, 0.5, 0.5, 0.5, n, 0.5) for label, n in supports.items()),
            ("confident", "0", 0.0, 0.0, 0.0, 0, 1.0),
            ("confident", "1", 1.0, 1.0, 1.0, 1, 1.0),
            ("confident", "macro", 0.5, 0.5, 0.5, 1, 1.0),
            ("confident", "weighted", 1.0, 1.0, 1.0, 1, 1.0),
        ],
    )


def test_threshold_sweep_flags_probability_equal_to_threshold(run):
    # Inclusive upper bound of each threshold range (percent) -> (flagged patients, true positives).
    counts_by_bound = {
        5: (8, 4),
        10: (7, 3),
        50: (6, 3),
        90: (4, 2),
        91: (3, 1),
        97: (2, 1),
        98: (1, 1),
        100: (0, 0),
    }
    expected = []
    for percent in range(101):
        flagged, tp = next(
            counts
            for upper_bound, counts in counts_by_bound.items()
            if percent <= upper_bound
        )
        tn = 4 - (flagged - tp)
        expected.append(
            (
                percent,
                flagged,
                (tp + tn) / 8,
                tp / max(flagged, 1),
                tp / 4,
                2 * tp / (flagged + 4),
            )
        )
    assert_rows(run("threshold_sweep"), expected)


def test_ensemble_threshold_is_inclusive_for_mean_and_exclusive_for_vote(
    spark, tmp_path
):
    persons = {
        1: (1, (0.5, 0.5, 0.5)),
        2: (1, (0.625, 0.625, 0.0)),
        3: (0, (1.0, 0.25, 0.25)),
        4: (0, (1.0, 1.0)),
    }
    source = write_tables(
        tmp_path,
        omop_person=[
            {"person_id": person_id, "outcome": outcome}
            for person_id, (outcome, _) in persons.items()
        ],
        risk_score=[
            score(person_id, model, probability)
            for person_id, (_, probabilities) in persons.items()
            for model, probability in [
                *zip(("boosted_a", "boosted_b", "forest"), probabilities),
                ("logistic", 1.0),
            ]
        ],
    )
    expected = [
        ("mean", 1, 1, 1, 0, 1 / 3, 0.5, 0.0),
        ("vote", 1, 0, 1, 1, 2 / 3, 0.5, 1.0),
    ]
    assert_rows(run_job("model_ensemble", spark, source, None), expected)

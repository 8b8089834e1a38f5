"""Tests for cohort rule and lookback window boundaries, table reuse across jobs, and resuming jobs."""

import pytest

from cohortloom.clinical import cohort as rules
from cohortloom.clinical import domains
from cohortloom.plans import cohort, extracts
from cohortloom.plans.study import Study
from cohortloom.sources.tables import FolderTables
from tests.building import (
    INDEX_TIME,
    parse_timestamp,
    concept,
    make_fact,
    force_skew_handling,
    visit,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, assert_rows, get_query_plan

EXCLUDED = None
POST_INDEX_DATE = "2018-01-01"

# Case name -> (facts, death date, expected outcome), where each fact is (code, time[, value, unit]).
CASES = {
    "no facts": ([], None, 0),
    "onset at the index time": ([("ICD10CM:E11.9", INDEX_TIME)], None, EXCLUDED),
    "onset just after it": ([("ICD10CM:E11.9", "2016-06-01 10:00:00.000001")], None, 1),
    "onset on the fifth anniversary": (
        [("ICD9CM:250.92", "2021-06-01 10:00")],
        None,
        1,
    ),
    "onset just after that": ([("ICD9CM:250.00", "2021-06-01 10:00:01")], None, 0),
    "the earliest onset counts": (
        [("ICD10CM:E11", POST_INDEX_DATE), ("ICD9CM:250.00", "2015-01-01")],
        None,
        EXCLUDED,
    ),
    "near misses of codes": (
        [
            (code, POST_INDEX_DATE)
            for code in ("ICD9CM:250.0", "icd10cm:E11", "ICD9CM:250.000")
        ],
        None,
        0,
    ),
    "HbA1c at the threshold": ([("LOINC:4548-4", POST_INDEX_DATE, 6.5, "%")], None, 1),
    "HbA1c outside the range": (
        [
            ("LOINC:4548-4", POST_INDEX_DATE, 6.49, "%"),
            ("LOINC:4548-4", POST_INDEX_DATE, 20.0, "%"),
        ],
        None,
        0,
    ),
    "HbA1c without a unit": ([("LOINC:4549-2", POST_INDEX_DATE, 8.0, None)], None, 0),
    "HbA1c with an empty unit": ([("LOINC:4549-2", POST_INDEX_DATE, 8.0, "")], None, 1),
    "HbA1c as a flow": ([("LOINC:4549-2", POST_INDEX_DATE, 8.0, "mL/min")], None, 0),
    "HbA1c as a concentration": (
        [("LOINC:17856-6", POST_INDEX_DATE, 8.0, "mg/dL")],
        None,
        0,
    ),
    "the unit that one test accepts": (
        [("LOINC:17856-6", POST_INDEX_DATE, 8.0, "mL/min")],
        None,
        1,
    ),
    "other diabetes at the index time": (
        [("ICD9CM:249.1", INDEX_TIME)],
        None,
        EXCLUDED,
    ),
    "other diabetes later": ([("ICD10CM:E13.1", POST_INDEX_DATE)], None, 0),
    "type 1 at any time": ([("ICD9CM:250.13", "2023-01-01")], None, EXCLUDED),
    "gestational at any time": ([("ICD9CM:648.81", "2013-01-01")], None, EXCLUDED),
    "another code of pregnancy": ([("ICD10CM:O24.429", POST_INDEX_DATE)], None, 0),
    "death without onset": ([], "2023-01-01", EXCLUDED),
    "death at onset": ([("ICD10CM:E11", POST_INDEX_DATE)], POST_INDEX_DATE, EXCLUDED),
    "death after onset": ([("ICD10CM:E11", POST_INDEX_DATE)], "2019-01-01", 1),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    patient_cases = list(enumerate(CASES.values()))
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        index_visit=[visit(patient) for patient, _ in patient_cases] * 2,
        observation_fact=[
            make_fact(patient, *event)
            for patient, (events, _, _) in patient_cases
            for event in events * 2
        ],
        patient_dimension=[
            {"patient_num": n, "death_date": parse_timestamp(death_date)}
            for n, (_, death_date, _) in patient_cases
            if death_date
        ],
    )


def get_outcomes_by_case(cohort_df):
    rows = cohort_df.select("patient_num", "outcome").collect()
    assert len(rows) == len(dict(rows))
    return {case: dict(rows).get(patient) for patient, case in enumerate(CASES)}


def test_cohort_rule_boundaries(spark, cases):
    assert get_outcomes_by_case(cohort.diabetes_cohort(spark, cases)) == {
        case: outcome for case, (*_, outcome) in CASES.items()
    }


def test_horizon_and_death_exclusion_are_configurable(spark, cases):
    outcomes = get_outcomes_by_case(
        cohort.diabetes_cohort(spark, cases, horizon_years=1, exclude_deaths=False)
    )
    assert (
        outcomes["onset just after it"],
        outcomes["HbA1c at the threshold"],
        outcomes["death without onset"],
    ) == (1, 0, 0)


def test_applies_time_window_per_domain(spark, tmp_path, either_plan):
    times = [
        "2015-02-28 09:59",
        "2015-02-28 10:00",
        "2016-02-29 09:59",
        "2016-02-29 10:00",
        "2016-02-29 10:01",
    ]
    codes = ["ICD10CM:A1", "RXNORM:1", "LOINC:1", "VIT|WT", "HT", "VIT|SMK", "Q1"]
    source = write_tables(
        tmp_path,
        index_visit=[visit(1, "2016-02-29 10:00")],
        observation_fact=[
            make_fact(1, code, time, 1.0, encounter=n)
            for code in codes
            for n, time in enumerate(times)
        ],
        concept_dimension=[
            concept("HT", "\\i2b2\\Vitals\\Height\\"),
            concept("HT", "\\i2b2\\Vitals\\Height\\Standing\\"),
            concept("Q1", "\\i2b2\\SDH\\Q1\\"),
            concept("VIT|SMK", "\\i2b2\\SDHX\\"),
        ],
    )
    study = Study(spark, source, staged=domains.ALL_DOMAINS, detailed=True)
    actual = {
        d.name: sorted(row.encounter_num for row in study.records(d).collect())
        for d in domains.ALL_DOMAINS
    }
    assert actual == {
        **dict.fromkeys(["diagnoses", "labs", "vitals", "tobacco"], [1, 2]),
        "medications": [1, 2, 3],
        "screening": [0, 1, 2],
        "height": [0, 1, 2, 3, 4],
    }


def test_encounter_is_counted_in_each_followup_year_with_facts(spark, tmp_path):
    events = [
        (INDEX_TIME, 1),
        ("2017-06-01 10:00", 2),
        ("2017-06-01 10:01", 2),
        ("2017-06-01 10:01", 2),
        ("2022-01-01", 3),
    ]
    facts = [
        make_fact(1, "NOTE", time, encounter=encounter) for time, encounter in events
    ]
    source = write_tables(
        tmp_path, index_visit=[visit(1), visit(2)], observation_fact=facts
    )
    assert_rows(
        cohort.followup_encounters(spark, source),
        [(1, 0, 2, 1, 1, 0, 0, 0), (2, 0, 0, 0, 0, 0, 0, 0)],
    )


def test_retention_finds_last_followup_year_among_facts_in_same_calendar_years(
    spark, tmp_path
):
    histories = {
        (1, INDEX_TIME): [
            "2020-01-05",
            "2020-06-01 10:01",
            "2020-12-30",
            "2021-06-01 10:01",
        ],
        (2, INDEX_TIME): ["2020-06-01 10:00", "2021-06-01 10:01", "2021-12-01"],
        (3, "2017-01-01"): ["2017-01-01", "2018-01-01", "2022-01-01 00:01"],
        (4, INDEX_TIME): ["2016-01-01", INDEX_TIME, "2023-01-01"],
    }
    facts = [
        make_fact(patient, "NOTE", time)
        for (patient, _), times in histories.items()
        for time in times
    ]
    source = write_tables(
        tmp_path, index_visit=[visit(*key) for key in histories], observation_fact=facts
    )
    assert_rows(cohort.retention_buckets(spark, source), enumerate([1, 1, 0, 0, 1, 1]))


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    facts_df, visits_df = FolderTables(spark, small_data).require(
        ["observation_fact", "index_visit"]
    )
    evidence_plan = get_query_plan(rules.get_diabetes_evidence(facts_df))
    assert (
        "StringStartsWith(concept_cd,ICD10CM:E11)" in evidence_plan
        and "observation_blob" not in evidence_plan
    )
    with force_skew_handling(spark):
        labs_plan = get_query_plan(
            domains.extract_patient_records(
                facts_df, visits_df.distinct(), [domains.LABS]
            ).of(domains.LABS)
        )
    assert (
        "StringStartsWith(concept_cd,LOINC)" in labs_plan
        and "GreaterThanOrEqual(start_date" in labs_plan
    )
    assert "observation_blob" not in labs_plan


def test_stored_cohort_is_reused_until_source_changes(spark, tmp_path):
    source = write_tables(tmp_path / "source", index_visit=[visit(1)])
    output = tmp_path / "output"
    original_files = cohort.diabetes_cohort(spark, source, output).inputFiles()
    assert Study(spark, source, output).cohort.inputFiles() == original_files
    rebuilt_df = cohort.diabetes_cohort(spark, source, output)
    assert rebuilt_df.inputFiles() != original_files and rebuilt_df.count() == 1
    write_tables(source, index_visit=[visit(1), visit(2)])
    assert Study(spark, source, output).cohort.count() == 2


def test_resumed_export_rewrites_only_incomplete_extracts(spark, small_data, tmp_path):
    def list_extract_files(name):
        return set((tmp_path / "extracts" / name).glob("*.parquet"))

    extracts.cohort_extract_run(spark, small_data, tmp_path)
    finished_files = list_extract_files("diagnoses")
    interrupted_files = list_extract_files("labs")
    next((tmp_path / "extracts/labs").glob("_FINISHED*")).unlink()
    report_df = extracts.cohort_extract_run(spark, small_data, tmp_path)
    assert list_extract_files("diagnoses") == finished_files and list_extract_files(
        "labs"
    ).isdisjoint(interrupted_files)
    assert_matches_reference_sql(report_df, "cohort_extract_run", small_data)

"""Tests for study medians when facts are skewed toward a few patients. All records are synthetic."""

import pytest

from cohortloom.clinical import domains
from cohortloom.operators import order_statistics
from cohortloom.operators.sizing import HOT_KEY_SETTING, SMALL_INPUT_SETTING
from cohortloom.plans.study import Study
from tests.building import concept, make_fact, session_settings, visit, write_tables
from tests.comparing import assert_rows


def test_medians_skip_hot_key_probe_when_fact_counts_are_known(
    spark, tmp_path, monkeypatch
):
    values = [(1, 150.0), (1, 160.0), (1, 170.0), (1, 200.0), (2, 140.0)]
    facts = [
        make_fact(patient, code, value=value)
        for patient, value in values
        for code in ("LOINC:1-1", "VIT|WT")
    ]
    facts += [make_fact(patient, "VIT|HT", value=70.0) for patient in (1, 2)]
    concepts = [concept("LOINC:1-1"), concept("VIT|HT", domains.HEIGHT.path)]
    visits = [visit(1), visit(2)]
    study = Study(
        spark,
        write_tables(
            tmp_path,
            observation_fact=facts,
            index_visit=visits,
            concept_dimension=concepts,
        ),
    )
    monkeypatch.setattr(
        order_statistics,
        "find_hot_keys",
        lambda *_: pytest.fail("the records were probed"),
    )
    with session_settings(spark, {SMALL_INPUT_SETTING: "0", HOT_KEY_SETTING: "3"}):
        assert study.hot_patients().size == 1
        assert_rows(
            study.lab_values.select("patient_num", "value"), [(1, 165.0), (2, 140.0)]
        )
        assert_rows(
            study.body_measures.select("patient_num", "median_weight"),
            [(1, 165.0), (2, 140.0)],
        )

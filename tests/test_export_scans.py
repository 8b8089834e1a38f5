"""Test how often the i2b2 export scans the fact table. All records are synthetic."""

import pytest

from cohortloom.clinical import domains
from cohortloom.connectors import i2b2
from cohortloom.operators import joins
from cohortloom.operators.sizing import HOT_KEY_SETTING
from cohortloom.plans.study import Study
from tests.building import make_fact, session_settings, visit, write_tables
from tests.comparing import assert_rows


def test_export_reuses_study_hot_keys_without_rescanning_facts(
    spark, tmp_path, monkeypatch
):
    diagnoses = [(1, "ICD10CM:I10")] * 5 + [(2, "ICD10CM:J45")]
    facts = [make_fact(*diagnosis) for diagnosis in diagnoses]
    study = Study(
        spark,
        write_tables(
            tmp_path, observation_fact=facts, index_visit=[visit(1), visit(1), visit(2)]
        ),
    )
    monkeypatch.setattr(
        joins,
        "fits_broadcast",
        lambda lookup_df: "patient_num" not in lookup_df.columns,
    )
    monkeypatch.setattr(
        domains, "find_hot_keys", lambda *_: pytest.fail("the facts were probed")
    )
    with session_settings(spark, {HOT_KEY_SETTING: "2"}):
        export = i2b2.export_site(study.tables, study.store, hot=study.hot_patients)
    assert_rows(export["i2b2_diagnoses"], diagnoses)

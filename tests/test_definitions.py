"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from cohortloom.jobs import JOBS
from cohortloom.plans import sql
from tests.building import (
    run_job,
    force_skew_handling,
    write_fuzzed_tables,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in sql.list_query_names()]

# Together, these jobs cover every operator that has a separate query plan for large inputs.
BROAD_COVERAGE_JOBS = [
    "model_table",
    "training_exclusions",
    "followup_encounters",
    "sparse_patient_summary",
    "subgroup_metrics",
    "roc_pr_curves",
    "probability_histogram",
    "i2b2_connector",
    "omop_all_features",
]

REPORTS_WITH_FIXED_ROWS = [
    "cohort_attrition",
    "cohort_extract_run",
    "ingredient_probe",
    "model_ensemble",
    "retention_buckets",
    "support_threshold_sweep",
    "warehouse_column_profile",
]


@pytest.fixture(scope="module")
def rough(data, tmp_path_factory):
    return write_fuzzed_tables(
        data, tmp_path_factory.mktemp("rough")
    ), tmp_path_factory.mktemp("rough_output")


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty")), tmp_path_factory.mktemp(
        "empty_output"
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data, output, name):
    assert_matches_reference_sql(run_job(name, spark, data, output), name, data)


@pytest.mark.parametrize("name", BROAD_COVERAGE_JOBS)
def test_large_input_plans_match_reference_sql_on_fuzzed_data(spark, rough, name):
    with force_skew_handling(spark):
        assert_matches_reference_sql(run_job(name, spark, *rough), name, rough[0])


@pytest.mark.parametrize("name", REPORTS_WITH_FIXED_ROWS)
def test_report_returns_fixed_rows_on_empty_input(spark, empty, name):
    report_df = run_job(name, spark, *empty)
    assert not report_df.isEmpty()
    assert_matches_reference_sql(report_df, name, empty[0])

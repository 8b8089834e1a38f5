"""Test scan counts and predicate pushdown for jobs that read the fact table."""

import pytest
from pyspark.sql import DataFrameWriter

from cohortloom.clinical import followup
from cohortloom.operators import joins
from cohortloom.plans import training
from cohortloom.plans.study import Study
from tests.building import force_skew_handling
from tests.comparing import get_query_plan


@pytest.mark.parametrize("count", [followup.encounter_counts, followup.retention])
def test_follow_up_pushes_down_earliest_index_date_filter(spark, small_data, count):
    study = Study(spark, small_data)
    pushed_filters = [
        line
        for line in get_query_plan(count(study.facts, study.cohort)).splitlines()
        if "PushedFilters" in line
    ]
    assert any("GreaterThan(start_date,2016-" in line for line in pushed_filters)


def test_training_on_large_warehouse_scans_facts_four_times(
    spark, small_data, tmp_path, monkeypatch
):
    scans = []

    def track_scans(target_class, action, get_df):
        original_method = getattr(target_class, action)

        def wrapper(instance, *args, **kwargs):
            scans.extend(
                file
                for file in get_df(instance).inputFiles()
                if "observation_fact" in file
            )
            return original_method(instance, *args, **kwargs)

        monkeypatch.setattr(target_class, action, wrapper)

    for action in ("save", "parquet"):
        track_scans(DataFrameWriter, action, lambda writer: writer._df)
    for action in ("collect", "count", "toArrow"):
        track_scans(type(spark.range(0)), action, lambda df: df)
    # Simulate a large warehouse: code lists can be broadcast, but patient-level tables cannot.
    monkeypatch.setattr(
        joins,
        "fits_broadcast",
        lambda lookup_df: "patient_num" not in lookup_df.columns,
    )
    with force_skew_handling(spark):
        training.boosted_training_run(
            spark,
            small_data,
            tmp_path,
            min_support=5,
            learners={"boosted": {"maxIter": 1}},
        )
    assert len(scans) == 4
    assert (
        not (tmp_path / "completeness").exists()
        and not (tmp_path / "retention").exists()
    )

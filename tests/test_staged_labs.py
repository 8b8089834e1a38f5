"""Test which lab results a training study stages from the warehouse. All records are synthetic."""

import pytest

from cohortloom.clinical import domains
from cohortloom.plans.model_study import ModelStudy
from tests.building import make_code_lines, concept, make_fact, visit, write_tables
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    ("listed", "most", "copied"), [(["1-1"], 1, 2), (["1-1"], 0, 3), ([], 1, 0)]
)
def test_training_stages_only_expert_labs_but_can_read_all_labs(
    spark, tmp_path, monkeypatch, listed, most, copied
):
    monkeypatch.setattr(domains, "MAX_NAMED_CODES", most)
    lab_results = [("LOINC:1-1", 2.0), ("LOINC:1-1", 4.0), ("LOINC:2-2", 5.0)]
    source = write_tables(
        tmp_path / "source",
        observation_fact=[
            make_fact(1, code, value=value) for code, value in lab_results
        ],
        index_visit=[visit(1)],
        concept_dimension=[concept("LOINC:1-1"), concept("LOINC:2-2")],
        code_file_line=make_code_lines(expert_labs=listed),
    )
    study = ModelStudy(spark, source, tmp_path / "output")
    assert_rows(study.expert_lab_values, [(1, "LOINC:1-1", 3.0)] * len(listed))
    (staging_dir,) = (tmp_path / "output/records").iterdir()
    assert (
        spark.read.schema("concept_cd string").parquet(str(staging_dir)).count()
        == copied
    )
    assert_rows(study.lab_values, [(1, "LOINC:1-1", 3.0), (1, "LOINC:2-2", 5.0)])

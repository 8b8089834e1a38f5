"""Test feature blocks on handwritten records, and the wide tables that the jobs write."""

import pandas as pd
import pytest

from cohortloom.clinical import labs
from cohortloom.plans import blocks, model_tables, warehouse
from cohortloom.sources.literals import literal_table
from tests.building import (
    make_code_lines,
    concept,
    make_fact,
    run_job,
    visit,
    write_tables,
)
from tests.comparing import assert_rows, collect_sorted_rows

CODE_MAP_LINES = make_code_lines(
    icd10_phecode=["I10.1,401.10", "Z01.1,500", "R1.1,1010", "K1,041"],
    icd9_phecode_v2=["1.1,2", "5.5,1010"],
    icd9_phecode_v1=["1.1,3", "2.2,4", "5.5,6"],
    icd9_to_icd10=["2.2|K1", "3.3|K1", "4.4|Q9.9", "6.6|Z01.1"],
    diabetes_drugs=["10", "30"],
    expert_labs=["1-1"],
)

PHECODE_FEATURES = {
    "ICD10CM:I10.1": "phe_401.1",
    "ICD10CM:Z01.1": "ICD10CM:Z01",
    "ICD10CM:R1.1": "ICD10CM:R1",
    "ICD10CM:X5.5": "ICD10CM:X5",
    "ICD10CM:I10.1 ": "ICD10CM:I10",
    "ICD10CM:1.1": "ICD10CM:1",
    "ICD9CM:1.1": "phe_2.0",
    "ICD9CM:2.2": "phe_4.0",
    "ICD9CM:3.3": "phe_41.0",
    "ICD9CM:4.4": "ICD9CM:4",
    "ICD9CM:5.5": "ICD9CM:5",
    "ICD9CM:6.6": "phe_500.0",
    "ICD10PCS:I10.1": "ICD10PCS:I10.1",
}


@pytest.fixture(scope="module")
def diagnosed(tmp_path_factory):
    facts = [make_fact(1, code) for code in PHECODE_FEATURES]
    source_dir = tmp_path_factory.mktemp("diagnosed")
    return write_tables(
        source_dir,
        index_visit=[visit(1)],
        observation_fact=facts,
        code_file_line=CODE_MAP_LINES,
    )


def test_phecode_lookup_applies_each_fallback(spark, diagnosed):
    assert_rows(
        warehouse.phecode_lookup(spark, diagnosed),
        [(*entry, 1) for entry in PHECODE_FEATURES.items()],
    )
    without_crosswalk = PHECODE_FEATURES | {
        "ICD9CM:3.3": "ICD9CM:3",
        "ICD9CM:6.6": "ICD9CM:6",
    }
    actual_df = warehouse.phecode_lookup(spark, diagnosed, icd9_crosswalk=False)
    assert_rows(actual_df, [(*entry, 1) for entry in without_crosswalk.items()])


def test_icd_categories_do_not_truncate_unmapped_icd9_codes(spark, diagnosed):
    categories = [
        "I1",
        "Z0",
        "R1",
        "X5",
        "1.",
        "K1",
        "Q9",
        "IC",
        "ICD9CM:11",
        "ICD9CM:55",
    ]
    assert_rows(
        blocks.icd_category_features(spark, diagnosed, category_length=2),
        [(1, name) for name in categories],
    )


def test_diabetes_drugs_require_exact_ingredient_match(spark, tmp_path):
    ingredients_by_rxcui = {
        "10": ["metformin"],
        "11": [None, "metformin"],
        "20": ["metformin", "other"],
        "30": [],
    }
    facts = [
        make_fact(1, "RXNORM: 11"),
        make_fact(2, "RXNORM:20"),
        make_fact(2, "RXNORM:30"),
        make_fact(2, "RXNORM:40"),
        make_fact(3, "RXNORM:10"),
        make_fact(4, "RXNORM:10", "2020-01-01"),
        make_fact(5, "RXNORM:10", "2020-01-01"),
        make_fact(5, "ICD10CM:E11", "2019-01-01"),
    ]
    source = write_tables(
        tmp_path,
        index_visit=map(visit, range(1, 6)),
        observation_fact=facts,
        concept_dimension=map(
            concept, ["RXNORM: 11", "RXNORM:20", "RXNORM:30", "RXNORM:40"]
        ),
        rx_ingredient=[
            {"rxcui": code, "ingredients": names}
            for code, names in ingredients_by_rxcui.items()
        ],
        code_file_line=CODE_MAP_LINES,
    )
    expected_flags = [
        (1, "metformin"),
        (2, "metformin_other"),
        (2, "rx_cui:30"),
        (2, "rx_cui:40"),
    ]
    assert_rows(blocks.medication_features(spark, source), expected_flags)
    assert_rows(
        blocks.diabetes_drug_exclusions(spark, source),
        [(1, True, False), (4, False, True)],
    )


def test_unit_is_outlier_only_outside_range_of_well_sampled_primary_unit(spark):
    rows = (
        [("common", "mg", 10.0), ("common", "mg", 20.0)] * 23
        + [
            ("common", "edge", 20.0),
            ("common", "near", 21.0),
            ("common", "far", 200.0),
            ("common", "zero", 0.0),
        ]
        + [("rare", "mg", 1.0)] * 48
        + [("rare", "g", 500.0), ("rare", None, 500.0)]
        + [("tied", "b", 1.0), ("tied", "a", 2.0)] * 25
        + [("constant", "mg", 0.1)] * 47
        + [("constant", "MG", 0.1)] * 3
    )
    outliers_df = labs.find_unit_outliers(
        literal_table(
            spark, rows, "concept_cd string, units_cd string, nval_num double"
        )
    )
    assert_rows(
        outliers_df.select("concept_cd", "units_cd", "far_off"),
        [
            ("common", "near", False),
            ("common", "far", True),
            ("common", "zero", True),
            ("tied", "b", False),
        ],
    )


@pytest.mark.parametrize(
    ("settings", "column", "value"),
    [
        ({}, "median_value", 2.0),
        ({"lab_summary": "mean"}, "mean_value", 3.0),
        ({"lab_summary": "latest", "clean_lab_units": False}, "latest_value", 900.0),
    ],
)
def test_settings_control_lab_aggregation(spark, tmp_path, settings, column, value):
    facts = [
        make_fact(1, "LOINC:1-1", value=result, unit="mg") for result in (1.0, 2.0, 6.0)
    ] * 20
    facts.append(make_fact(1, "LOINC:1-1", "2016-05-01", 900.0, "ug"))
    tables = dict(
        observation_fact=facts,
        concept_dimension=[concept("LOINC:1-1")],
        code_file_line=CODE_MAP_LINES,
    )
    features_df = blocks.lab_features(
        spark, write_tables(tmp_path, index_visit=[visit(1)], **tables), **settings
    )
    assert_rows(features_df.select(column, "is_expert"), [(value, True)])


def test_screened_patients_without_valid_answer_get_all_zero_row(spark, tmp_path):
    answers = [(1, 1.0), (1, 2.0), (2, 1.0), (2, 9.0), (3, None), (4, 19.0)]
    source = write_tables(
        tmp_path / "source",
        index_visit=map(visit, range(1, 6)),
        observation_fact=[
            make_fact(patient, "Q", quantity_num=answer) for patient, answer in answers
        ],
        concept_dimension=[concept("Q", "\\i2b2\\SDH\\Q\\")],
    )
    assert_rows(
        blocks.screening_answers(spark, source, tmp_path / "output"),
        [(1, "Q", 2.0), (4, "Q", 19.0)],
    )
    wide_df = spark.read.parquet(str(tmp_path / "output/wide/screening"))
    assert wide_df.columns == ["patient_num", "Q_19.0", "Q_2.0"]
    assert_rows(wide_df, [(1, 0, 1), (2, 0, 0), (3, 0, 0), (4, 1, 0)])


@pytest.mark.parametrize(
    ("job", "name", "keep"),
    [
        ("medication_features", "medications", "true"),
        ("diagnosis_features", "diagnoses_without_z", "NOT is_z"),
        ("icd_category_features", "icd_categories", "true"),
        ("tobacco_flags", "tobacco", "true"),
    ],
)
def test_wide_flag_table_matches_long_format_flags(
    spark, data, output, job, name, keep
):
    expected_flags = {
        row[:2]
        for row in collect_sorted_rows(run_job(job, spark, data, output).where(keep))
    }
    cells = pd.read_parquet(output / "wide" / name).set_index("patient_num").stack()
    assert cells.index.is_unique and set(cells.unique()) == {0, 1}
    assert set(cells[cells == 1].index) == expected_flags


def test_wide_model_table_matches_pivoted_cells_with_nulls_filled(spark, data, output):
    cells_df = model_tables.model_table(spark, data, output).toPandas()
    wide_df = (
        pd.read_parquet(output / "wide/model_table/core-vitals-community")
        .set_index("patient_num")
        .sort_index()
    )
    assert wide_df["first_outcome_date"][wide_df["outcome"] == 1].notna().all()

    blocks_by_feature = dict(zip(cells_df["feature"], cells_df["block"]))
    fill_values = {
        name: -100 if block in ("lab", "vital", "community") else 0
        for name, block in blocks_by_feature.items()
    }
    del fill_values["age_group"]
    expected_df = cells_df.pivot(
        index="patient_num", columns="feature", values="value"
    ).fillna(fill_values)
    actual_df = wide_df.drop(columns="first_outcome_date")
    pd.testing.assert_frame_equal(
        actual_df, expected_df, check_like=True, check_dtype=False, check_names=False
    )


def test_writing_variant_reuses_blocks_and_preserves_other_variants(
    spark, data, output
):
    def list_part_files():
        return {
            *output.glob("wide/model_table/core/*.parquet"),
            *output.glob("expert_lab_values/*.parquet"),
        }

    model_tables.model_table(spark, data, output, variant="core")
    files_before = list_part_files()
    model_tables.model_table_variants(spark, data, output, variants=["all_labs"])
    assert files_before and list_part_files() == files_before
    assert (
        output / "wide/model_table/core-all_labs-vitals-community/_SUCCESS"
    ).exists()

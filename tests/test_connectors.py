"""Tests for the i2b2 and OMOP connector options."""

import pandas as pd
import pytest

from cohortloom.connectors.omop import DisallowedUnitError
from cohortloom.plans import cohort, sites
from cohortloom.sources.formats import MissingColumnsError
from cohortloom.sources.store import Store
from cohortloom.sources.tables import FolderTables
from tests.building import make_code_lines, write_fuzzed_tables, write_tables
from tests.comparing import assert_matches_reference_sql, assert_rows

# Synthetic area of 8,000 people: 1,816 graduates (22.7%), 1,048 in poverty (13.1%), 272 of 6,400 unemployed (4.25%).
CENSUS = {
    "B01003_001E": 8000,
    "B15003_022E": 1204,
    "B15003_023E": 431,
    "B15003_024E": 97,
    "B15003_025E": 84,
    "B19013_001E": 57_250,
    "B19083_001E": 0.4375,
    "B23025_001E": 6400,
    "B23025_005E": 272,
    "C17002_002E": 415,
    "C17002_003E": 633,
}


def make_measurement(person_id, code, value, unit):
    return {
        "person_id": person_id,
        "measurement_source_value": code,
        "value_as_number": value,
        "unit_source_value": unit,
    }


def make_drug(person_id, code, name):
    return {
        "person_id": person_id,
        "concept_code": code,
        "ancestor_drug_concept_name": name,
    }


@pytest.fixture(scope="module")
def rough(small_data, tmp_path_factory):
    return write_fuzzed_tables(small_data, tmp_path_factory.mktemp("rough_site"))


@pytest.fixture
def site(tmp_path):
    census_by_zcta = {
        "01234": CENSUS,
        "55555": CENSUS | {"B01003_001E": 0, "B23025_005E": 2469, "B23025_001E": 20000},
    }
    zip_codes = {1: "1234-5678", 2: "55555", 3: "99999", 4: None}
    return write_tables(
        tmp_path / "site",
        omop_person=[
            {"person_id": n, "outcome": 0, "sex_cd": "F", "zipcode": code}
            for n, code in zip_codes.items()
        ],
        omop_measurement=[
            make_measurement(1, "29463-7", 100.0, "kg"),
            make_measurement(1, "LOINC:8302-2", 70.0, "in"),
            make_measurement(1, "8302-2", 178.0, "cm"),
            make_measurement(1, "8480-6", 120.0, None),
            make_measurement(1, "2345-7", 90.0, "mg/dL"),
            make_measurement(1, "LOINC:2345-7", 100.0, "mg/dL"),
        ],
        omop_drug=[
            make_drug(1, None, "Aspirin"),
            make_drug(2, None, "aspirin"),
            make_drug(3, "10", "metformin"),
        ],
        omop_cvs=[{"person_id": 2, "acs_medhhincome": income} for income in (6.0, 8.0)],
        rx_ingredient=[{"rxcui": "10", "ingredients": ["metformin"]}],
        code_file_line=make_code_lines(diabetes_drugs=["10"]),
        zcta_cvs=[
            {"zcta": zcta, "indicator": name, "period": "2013-2017", "fact": value}
            for zcta, indicators in census_by_zcta.items()
            for name, value in indicators.items()
        ],
    )


def test_census_percentages_round_half_to_even_and_handle_missing_data(spark, site):
    assert_rows(
        sites.omop_census_by_zip(spark, site),
        [
            (1, "01234", 0.4375, 57250.0, 22.7, 13.1, 4.25),
            (2, "55555", 0.4375, 57250.0, None, None, 12.34),
            (3, "99999", None, None, None, None, None),
            (4, None, None, None, None, None, None),
        ],
    )


def test_predict_mode_with_fill_missing_and_site_community_file(spark, site, tmp_path):
    output = tmp_path / "output"
    options = dict(
        mode="predict", fill_missing=True, community="file", write_domains=True
    )
    features_df = sites.omop_connector(spark, site, output, **options)
    assert "outcome" not in features_df.columns
    assert_rows(
        features_df.select(
            "person_id", "gender_cd_w", "loinc_2345_7", "bmi", "acs_medhhincome"
        ),
        [(1, 1, 95.0, 220.462 / 70**2 * 703, -10.0), (2, 1, -10.0, -10.0, 7.0)],
    )
    assert sorted(pd.read_parquet(output / "rejected_vitals")["vital"]) == [
        "height",
        "systolic",
    ]
    assert len(list((output / "domains").iterdir())) == 6


def test_features_differing_only_in_case_get_distinct_columns(spark, site, tmp_path):
    sites.omop_all_features(spark, site, tmp_path / "output")
    features_df = spark.read.parquet(str(tmp_path / "output/omop_all_features"))
    actual_df = features_df.select(
        "person_id", "outcome", "Aspirin", "aspirin#2", "LOINC:2345-7"
    )
    assert_rows(actual_df, [(1, 0, 1, 0, 95.0), (2, 0, 0, 1, -10.0)])


def test_strict_units_error_lists_rejected_vital_signs(spark, site):
    with pytest.raises(DisallowedUnitError, match="height, systolic"):
        sites.omop_unit_check(spark, site, strict_units=True)


def test_unaggregated_labs_must_be_unique(spark, site):
    with pytest.raises(Exception, match="several results of LOINC:2345-7"):
        sites.omop_lab_medians(spark, site, aggregate_labs=False).collect()


def test_rejects_invalid_mode(spark, site):
    with pytest.raises(ValueError, match="mode must be one of model, predict"):
        sites.omop_connector(spark, site, mode="evaluate")


@pytest.mark.parametrize("job", [sites.omop_connector, sites.omop_all_features])
def test_omop_job_fails_on_missing_column_before_writing(spark, site, tmp_path, job):
    drugs_path = site / "omop_drug.parquet"
    pd.read_parquet(drugs_path).drop(columns="concept_code").to_parquet(drugs_path)
    with pytest.raises(MissingColumnsError, match="concept_code"):
        job(spark, site, tmp_path / "output")
    assert not list((tmp_path / "output").rglob("part-*"))


def test_i2b2_connector_fails_on_missing_terminology_column_before_writing(
    spark, site, tmp_path
):
    ingredients_path = site / "rx_ingredient.parquet"
    pd.read_parquet(ingredients_path).drop(columns="ingredients").to_parquet(
        ingredients_path
    )
    with pytest.raises(MissingColumnsError, match="ingredients"):
        sites.i2b2_connector(spark, site, tmp_path / "output")
    assert not list((tmp_path / "output").rglob("part-*"))


def test_labelled_i2b2_export_adds_only_outcome_column(spark, rough):
    features_df = sites.i2b2_connector(spark, rough, labelled=True, input_format="csv")
    assert_matches_reference_sql(features_df.drop("outcome"), "i2b2_connector", rough)
    outcomes = {
        row.patient_num: row.outcome
        for row in cohort.diabetes_cohort(spark, rough).collect()
    }
    actual = dict(features_df.select("patient_num", "outcome").collect())
    assert actual == {patient: outcomes.get(patient) for patient in actual} and set(
        actual.values()
    ) == {0, 1, None}


def test_omop_csv_export_matches_reference_sql(spark, rough, tmp_path):
    export_store = Store(spark, tmp_path / "export")
    tables = FolderTables(spark, rough)
    for name in ("omop_person", "omop_measurement", "omop_condition", "omop_drug"):
        export_store.write(f"{name}.csv", tables[name], "csv")
    features_df = sites.omop_connector(
        spark,
        tmp_path / "export",
        shared=rough,
        input_format="csv",
        output_format="csv",
    )
    assert_matches_reference_sql(features_df, "omop_connector", rough)


def test_i2b2_csv_export_matches_reference_sql(spark, rough, tmp_path):
    features_df = sites.i2b2_connector(
        spark, rough, tmp_path, input_format="csv", output_format="csv"
    )
    assert_matches_reference_sql(features_df, "i2b2_connector", rough)
    assert (
        len(list((tmp_path / "export").glob("*.csv")))
        == len(list((tmp_path / "domains").iterdir()))
        == 6
    )
    assert not list(tmp_path.rglob("*.parquet"))


def test_i2b2_connector_runs_without_output_directory(spark, rough):
    assert_matches_reference_sql(
        sites.i2b2_connector(spark, rough), "i2b2_connector", rough
    )


def test_i2b2_site_features_accept_ingredients_and_preaggregated_labs(
    spark, site, tmp_path
):
    csv_contents = {
        "patient_details": "PATIENT_NUM,Age_at_encounter_date,Sex_CD,Race_CD,Hispanic_CD,Gender_CD\n"
        "1,50,F,DEM|RACE:05,Y,W\n2,,,,,\n3,,,,,\n4,,,,,",
        "labresults": "PATIENT_NUM,LabLOINC,Result_Number,Result_Unit\n3,LOINC:4548-4,5.5,\n4,LOINC:2085-9,1,mmol/L",
        "diagnoses": "PATIENT_NUM,CONCEPT_CD",
        "medications": "PATIENT_NUM,rxcui\n1,acyclovir\n2,metformin",
        "bmi_and_bp": "PATIENT_NUM,CONCEPT_CD,NVAL_NUM,UNITS_CD",
        "cvs": "PATIENT_NUM,Indicator,FACT",
    }
    for name, content in csv_contents.items():
        (site / f"i2b2_{name}.csv").write_text(content)
    features_df = sites.i2b2_site_features(
        spark, site, input_format="csv", map_drugs=False, aggregate_labs=False
    )
    actual_df = features_df.select(
        "patient_num", "age_group", "acyclovir", "race_cd_05", "loinc_4548_4"
    )
    assert_rows(actual_df, [(1, 2, 1, 1, -100.0), (3, None, 0, 0, 5.5)])

    with pytest.raises(MissingColumnsError, match="outcome"):
        sites.i2b2_site_features(
            spark, site, tmp_path / "output", input_format="csv", labelled=True
        )
    (site / "i2b2_cvs.csv").write_text("PATIENT_NUM,Indicator")
    with pytest.raises(MissingColumnsError, match="fact"):
        sites.i2b2_site_features(spark, site, tmp_path / "output", input_format="csv")
    assert not list((tmp_path / "output").rglob("part-*"))

"""Tests for feature blocks and model input on small synthetic warehouses, with hand-computed expected rows."""

import pytest

from tests.building import (
    INDEX_TIME,
    parse_timestamp,
    make_code_lines,
    concept,
    make_fact,
    run_job,
    visit,
    write_tables,
)
from tests.comparing import assert_rows

GLUCOSE, OTHER_LAB = "LOINC:2345-7", "LOINC:1-1"
HEIGHT = concept("VIT|HT", "\\i2b2\\Vitals\\Height\\")


def make_area_indicator(indicator, value, period="2016-2020"):
    return {"zcta": "01234", "indicator": indicator, "period": period, "fact": value}


def make_drug_class(name):
    return {"class_id": "x", "class_name": name}


class TestBlocks:
    @pytest.fixture(scope="class")
    def run(self, spark, tmp_path_factory):
        labs = [
            make_fact(1, GLUCOSE, "2015-06-01 09:59", 1.0),
            make_fact(1, GLUCOSE, "2015-06-01 10:00", 80.0, encounter=2),
            make_fact(1, GLUCOSE, "2015-06-01 10:00", 70.0, encounter=3),
            make_fact(1, GLUCOSE, "2016-05-01", 120.0, "z", encounter=4),
            make_fact(1, GLUCOSE, "2016-05-01", 90.0, "z", encounter=5),
            *(
                make_fact(1, GLUCOSE, "2016-05-01", 100.0, unit, encounter=5)
                for unit in (None, "Z", "mg", "mg")
            ),
            make_fact(1, GLUCOSE, "2016-05-02", None),
            make_fact(1, GLUCOSE, INDEX_TIME, 2.0),
            make_fact(2, GLUCOSE, value=50.0),
        ]
        vitals = {
            (1, "VIT|WT"): (65, 150, 160, 180, 180, 600),
            (1, "VIT|HT"): (36, 36, 36, 70, 70, 68, 68, 60),
            (2, "VIT|WT_LB"): (200,),
            (2, "VIT|HT"): (96,),
            (3, "VIT|WT"): (120,),
            (1, "VIT|DIASTOLIC"): (40, 70, 70, 100, 160),
            (1, "VIT|SYSTOLIC"): (60, 190),
            (2, "VIT|SYSTOLIC"): (61, 189),
            (3, "VIT|SYSTOLIC"): (200,),
        }
        source = write_tables(
            tmp_path_factory.mktemp("blocks"),
            index_visit=map(visit, (1, 2, 3)),
            patient_dimension=[
                {"patient_num": 1, "zip_cd": "01234"},
                {"patient_num": 2, "zip_cd": "1234"},
            ],
            concept_dimension=[
                concept(GLUCOSE, name="Glucose"),
                HEIGHT,
                *(concept(f"RXNORM:{n}") for n in (1, 2, 3)),
            ],
            observation_fact=[
                *labs,
                *(
                    make_fact(*key, value=value)
                    for key, values in vitals.items()
                    for value in values
                ),
                *(
                    make_fact(patient, f"RXNORM:{n}")
                    for patient, n in ((1, 1), (1, 1), (1, 2), (2, 3))
                ),
            ],
            rx_ingredient=[
                {
                    "rxcui": "1",
                    "drug_classes": [
                        make_drug_class("statin"),
                        make_drug_class(None),
                        None,
                        make_drug_class("statin"),
                    ],
                },
                {
                    "rxcui": "2",
                    "drug_classes": [
                        make_drug_class("statin"),
                        make_drug_class("Statin"),
                        make_drug_class("acid"),
                    ],
                },
            ],
            zcta_cvs=[
                *(
                    make_area_indicator("ACS_GINI", value)
                    for value in (0.25, 0.25, 1.0, None)
                ),
                make_area_indicator("ACS_MedHHIncome", None),
                make_area_indicator("ACS_pctCollGrad", 30.0, "2013-2017"),
                make_area_indicator("ACS_PCTPOVERTY100", 9.0),
                make_area_indicator("ACS_Unemployment", 0.0),
            ],
        )
        output = tmp_path_factory.mktemp("blocks_output")
        return lambda job_name: run_job(job_name, spark, source, output)

    def test_latest_lab_breaks_ties_by_encounter_value_and_unit(self, run):
        first = (1, GLUCOSE, 5, parse_timestamp("2016-05-01"))
        second = (2, GLUCOSE, 1, parse_timestamp("2016-01-01"))
        assert_rows(
            run("lab_latest"),
            [(*first, "Glucose", 100.0, "mg"), (*second, "Glucose", 50.0, None)],
        )

    def test_lab_aggregates_include_duplicates_and_use_one_year_lookback(self, run):
        # (80 + 70 + 120 + 90 + 4 * 100) / 8 = 95
        expected = [
            (1, GLUCOSE, "Glucose", 100.0, 80.0, 95.0),
            (2, GLUCOSE, "Glucose", 50.0, 50.0, 50.0),
        ]
        assert_rows(run("lab_latest_oldest_mean"), expected)
        assert_rows(
            run("lab_means").select("patient_num", "mean_value"), [(1, 95.0), (2, 50.0)]
        )

    def test_bmi_uses_median_weight_and_smallest_modal_height(self, run):
        assert_rows(
            run("body_mass_index"),
            [(1, 68.0, 170.0, 170 / 68**2 * 703), (2, None, 200.0, None)],
        )

    def test_blood_pressure_means_use_only_readings_strictly_within_range(self, run):
        assert_rows(run("blood_pressure_means"), [(1, 80.0, None), (2, None, 125.0)])

    def test_community_indicators_require_exact_zip_period_and_name(self, run):
        assert_rows(
            run("community_indicators"), [(1, 0.5, -100.0, -100.0, -100.0, 0.0)]
        )

    def test_drug_classes_are_distinct_and_sorted_by_code_point(self, run):
        assert_rows(
            run("patient_drug_classes"),
            [(1, ["Statin", "acid", "statin"], 3), (2, [], 0)],
        )


class TestModelInput:
    """Patients 1-51 have hypertension; 2-50 and 53 have a medication; 2-52 have glucose, another lab and a Z code.

    Patient 54 has no data, and 55-58 each meet an exclusion criterion. Patient 2 has a positive outcome with an HbA1c
    of 6.5, while patient 3 stays negative at 6.45.
    """

    @pytest.fixture(scope="class")
    def run(self, spark, tmp_path_factory):
        facts = [
            *(make_fact(patient, "ICD10CM:I10") for patient in range(1, 52)),
            *(make_fact(patient, "RXNORM:1") for patient in (*range(2, 51), 53)),
            *(make_fact(patient, "ICD10CM:Z00.0") for patient in range(2, 53)),
            *(make_fact(patient, OTHER_LAB, value=1.0) for patient in range(2, 53)),
            *(
                make_fact(patient, GLUCOSE, value=-100.0 if patient == 3 else 90.0)
                for patient in range(2, 53)
            ),
            make_fact(2, "VIT|WT", value=140.0),
            make_fact(2, "VIT|HT", value=70.0),
            make_fact(2, "SDH:food", quantity_num=1.0),
            make_fact(3, "SDH:food", quantity_num=9.0),
            make_fact(2, "LOINC:4548-4", "2018-01-01", 6.5, "%"),
            make_fact(3, "LOINC:4548-4", "2018-06-01 10:00", 6.45, "%"),
            make_fact(4, "NOTE", "2017-01-01"),
            make_fact(5, "NOTE", "2018-06-01 10:01"),
            make_fact(6, "NOTE", INDEX_TIME),
            make_fact(7, "NOTE", "2023-01-01"),
            make_fact(10, "RXNORM:9"),
            make_fact(10, "RXNORM:9", "2019-01-01"),
            make_fact(11, "RXNORM:9", "2019-01-01"),
            make_fact(55, "ICD10CM:E11"),
            make_fact(55, "ICD10CM:E10"),
            make_fact(56, "ICD10CM:E13"),
            make_fact(57, "ICD10CM:E10", "2022-01-01"),
        ]
        ages = {1: None, 3: 51, 4: 50, 5: 51}
        codes = ("RXNORM:1", "RXNORM:9", GLUCOSE, OTHER_LAB)
        source = write_tables(
            tmp_path_factory.mktemp("model_input"),
            observation_fact=facts,
            index_visit=[
                visit(patient, age=ages.get(patient, 40))
                for patient in (*range(1, 59), 1)
            ],
            patient_dimension=[
                {
                    "patient_num": 2,
                    "zip_cd": "01234",
                    "race_cd": "DEM|RACE:05",
                    "gender_cd": "W",
                    "sex_cd": "NI",
                },
                {"patient_num": 58, "death_date": parse_timestamp("2020-01-01")},
            ],
            concept_dimension=[
                HEIGHT,
                concept("SDH:food", "\\i2b2\\SDH\\food\\"),
                *map(concept, codes),
            ],
            rx_ingredient=[
                {"rxcui": "1", "ingredients": ["acyclovir"]},
                {"rxcui": "9", "ingredients": ["metformin"]},
            ],
            code_file_line=make_code_lines(
                icd10_phecode=["header", "I10,401.1"],
                expert_labs=["2345-7"],
                diabetes_drugs=["9"],
            ),
            zcta_cvs=[make_area_indicator("ACS_MedHHIncome", 0.0)],
        )
        output = tmp_path_factory.mktemp("model_input_output")
        return lambda job_name: run_job(job_name, spark, source, output)

    def test_feature_support_requires_more_than_50_patients(self, run):
        assert_rows(
            run("feature_support"),
            [
                ("dx", "ICD10CM:Z00", 51, True, 1),
                ("dx", "phe_401.1", 51, True, 2),
                ("lab", OTHER_LAB, 51, True, 1),
                ("lab", GLUCOSE, 51, True, 2),
                ("med", "acyclovir", 50, False, 1),
                ("med", "metformin", 1, False, 2),
            ],
        )

    def test_sweep_drops_features_when_threshold_reaches_support(self, run):
        default_thresholds = (10, 20, 40, 50, 60, 80, 200)
        lab_thresholds = (20, 40, 50, 60, 80, 100, 120, 140)
        assert_rows(
            run("support_threshold_sweep"),
            [
                *(
                    ("med", t, 1, 50, 0) if t < 50 else ("med", t, 0, 0, 50)
                    for t in default_thresholds
                ),
                *(
                    ("dx", t, 2, 52, 0) if t <= 50 else ("dx", t, 0, 0, 52)
                    for t in default_thresholds
                ),
                *(
                    ("lab", t, 1, 51, 0) if t <= 50 else ("lab", t, 0, 0, 51)
                    for t in lab_thresholds
                ),
            ],
        )

    def test_model_table_contains_only_informative_cells(self, run):
        assert_rows(
            run("model_table").filter("patient_num IN (1, 2, 53, 54)"),
            [
                (1, "dx", "phe_401.1", 1.0),
                (1, "label", "outcome", 0.0),
                (2, "dx", "phe_401.1", 1.0),
                (2, "lab", GLUCOSE, 90.0),
                (2, "label", "outcome", 1.0),
                (2, "demo", "age_group", 1.0),
                (2, "demo", "race_cd_05", 1.0),
                (2, "demo", "gender_cd_W", 1.0),
                (2, "vital", "mode_height", 70.0),
                (2, "vital", "median_weight", 140.0),
                (2, "vital", "bmi", 140 / 70**2 * 703),
                (2, "community", "acs_medhhincome", 0.0),
            ],
        )

    def test_each_variant_changes_its_own_blocks(self, run):
        core = {
            "dx": (51, 1, 51),
            "lab": (51, 1, 51),
            "label": (52, 1, 52),
            "demo": (51, 3, 53),
        }
        standard = core | {"vital": (1, 3, 3), "community": (1, 1, 1)}
        screened = {
            "dx": (2, 1, 2),
            "lab": (2, 1, 2),
            "label": (2, 1, 2),
            "demo": (2, 3, 4),
            "screening": (1, 1, 1),
        }
        variants = {
            "core": core,
            "with_z": standard | {"dx": (52, 2, 102)},
            "icd_category": standard | {"dx": (52, 2, 102)},
            "all_labs": standard | {"lab": (51, 2, 102)},
            "screening": standard | screened,
        }
        expected = [
            (name, block, *sizes)
            for name, blocks in variants.items()
            for block, sizes in blocks.items()
        ]
        assert_rows(run("model_table_variants"), expected)

    def test_selected_features_encode_missing_values_as_null_or_zero(self, run):
        features_df = run("selected_features")
        assert {row.patient_num for row in features_df.collect()} == set(
            range(1, 53)
        ) - {10, 11}
        columns = [
            "outcome",
            "age_group",
            "acyclovir",
            "phe_401_1",
            "loinc_2345_7",
            "acs_medhhincome",
            "gender_cd_w",
        ]
        assert_rows(
            features_df.filter("patient_num <= 3").select("patient_num", *columns),
            [
                (1, 0, None, 0, 1, None, None, 0),
                (2, 1, 1, 0, 1, 90.0, 0.0, 1),
                (3, 0, 2, 0, 1, None, None, 0),
            ],
        )

    def test_exclusion_flags_at_index_time_two_year_and_age_50_boundaries(self, run):
        assert_rows(
            run("training_exclusions").filter("patient_num <= 7"),
            [
                (1, 0, True, False, True),
                (2, 1, False, False, False),
                (3, 0, False, True, False),
                (4, 0, False, False, False),
                (5, 0, False, False, False),
                (6, 0, True, False, False),
                (7, 0, False, False, False),
            ],
        )

    def test_attrition_excludes_each_patient_at_first_matching_step(self, run):
        assert_rows(
            run("cohort_attrition"),
            [
                (0, "index_patients", 0, 58),
                (1, "prior_onset", 1, 57),
                (2, "other_diabetes", 1, 56),
                (3, "type1_or_gestational", 1, 55),
                (4, "death", 1, 54),
                (5, "no_data", 1, 53),
                (6, "no_kept_feature", 1, 52),
                (7, "drug_before_index", 1, 51),
                (8, "drug_after_index", 1, 50),
            ],
        )

"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema from the given column names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The i2b2 star schema, plus each patient's index visit and community indicators by ZIP Code Tabulation Area (ZCTA).
WAREHOUSE = {
    "observation_fact": columns(
        patient_num=LONG,
        encounter_num=LONG,
        concept_cd=TEXT,
        start_date=TIME,
        nval_num=DOUBLE,
        units_cd=TEXT,
        quantity_num=DOUBLE,
        rx_dose_ordered=DOUBLE,
        rx_dose_ordered_unit=TEXT,
        rx_quantity=DOUBLE,
        observation_blob=TEXT,
        import_date=TIME,
    ),
    "index_visit": columns(
        patient_num=LONG, index_start_date=TIME, age_at_encounter_date=INT
    ),
    "patient_dimension": columns(
        patient_num=LONG,
        death_date=TIME,
        zip_cd=TEXT,
        sex_cd=TEXT,
        race_cd=TEXT,
        hispanic_cd=TEXT,
        gender_cd=TEXT,
    ),
    "concept_dimension": columns(concept_path=TEXT, concept_cd=TEXT, name_char=TEXT),
    "zcta_cvs": columns(zcta=TEXT, indicator=TEXT, period=TEXT, fact=DOUBLE),
}

# Raw lines of the code-map files, and the drug terminology.
TERMINOLOGY = {
    "code_file_line": columns(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "rx_ingredient": columns(
        rxcui=TEXT,
        ingredients=ArrayType(TEXT),
        drug_classes=ArrayType(columns(class_id=TEXT, class_name=TEXT)),
    ),
}

# Files exported by an i2b2 site.
I2B2_EXPORT = {
    "i2b2_patient_details": columns(
        patient_num=LONG,
        age_at_encounter_date=INT,
        sex_cd=TEXT,
        race_cd=TEXT,
        hispanic_cd=TEXT,
        gender_cd=TEXT,
    ),
    "i2b2_labresults": columns(
        patient_num=LONG, labloinc=TEXT, result_number=DOUBLE, result_unit=TEXT
    ),
    "i2b2_diagnoses": columns(patient_num=LONG, concept_cd=TEXT),
    "i2b2_medications": columns(patient_num=LONG, rxcui=TEXT),
    "i2b2_bmi_and_bp": columns(
        patient_num=LONG, concept_cd=TEXT, nval_num=DOUBLE, units_cd=TEXT
    ),
    "i2b2_cvs": columns(patient_num=LONG, indicator=TEXT, fact=DOUBLE),
}
# Columns also required in the patient file of a labelled export.
I2B2_LABELS = columns(patient_num=LONG, outcome=INT)

# Files exported by an OMOP site. Only sites that compute their own community indicators provide omop_cvs.
OMOP_EXPORT = {
    "omop_person": columns(
        person_id=LONG,
        age_at_index=INT,
        outcome=INT,
        race_cd=TEXT,
        hispanic_cd=TEXT,
        sex_cd=TEXT,
        zipcode=TEXT,
    ),
    "omop_measurement": columns(
        person_id=LONG,
        measurement_source_value=TEXT,
        value_as_number=DOUBLE,
        unit_source_value=TEXT,
    ),
    "omop_condition": columns(person_id=LONG, vocabulary_id=TEXT, concept_code=TEXT),
    "omop_drug": columns(
        person_id=LONG,
        drug_exposure_start_date=DateType(),
        concept_code=TEXT,
        ancestor_drug_concept_name=TEXT,
    ),
    "omop_cvs": columns(
        person_id=LONG,
        acs_gini=DOUBLE,
        acs_medhhincome=DOUBLE,
        acs_pctcollgrad=DOUBLE,
        acs_pctpoverty100=DOUBLE,
        acs_unemployment=DOUBLE,
    ),
}

# Risk scores from externally trained models.
SCORES = {"risk_score": columns(patient_id=LONG, model_name=TEXT, probability=DOUBLE)}

SCHEMAS = {**WAREHOUSE, **TERMINOLOGY, **I2B2_EXPORT, **OMOP_EXPORT, **SCORES}

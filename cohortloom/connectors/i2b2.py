"""Write the six-file export of an i2b2 site and build a feature table from it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortloom.clinical import (
    PATIENT,
    diagnoses,
    features,
    labs,
    medications,
    social,
    vitals,
)
from cohortloom.clinical.cohort import deduplicate_index_visits
from cohortloom.clinical.domains import (
    DETAIL_COLUMNS,
    DOMAIN_BITMASK_COLUMN,
    RESULT_COLUMNS,
    Domain,
    Records,
    extract_patient_records,
)
from cohortloom.clinical.terminology import Terminology
from cohortloom.functions.codes import LOINC_PREFIX, rxcui
from cohortloom.functions.demographics import UNINFORMATIVE_CODES
from cohortloom.functions.measures import VITAL_PREFIXES
from cohortloom.operators.reshape import columns_to_cells, to_cells
from cohortloom.operators.sets import union_all, with_membership_flags
from cohortloom.operators.sizing import HotKeySource
from cohortloom.sources.formats import require_format
from cohortloom.sources.schemas import I2B2_EXPORT, I2B2_LABELS, TERMINOLOGY
from cohortloom.sources.scratch import materialize
from cohortloom.sources.store import Store
from cohortloom.sources.tables import FolderTables, Tables

EXPORTED_TABLES = ("observation_fact", "index_visit", "patient_dimension", "zcta_cvs")
# Sites export every code in a domain; the connector filters them downstream.
EXPORTED_DIAGNOSES = Domain("diagnoses", ("ICD",))
EXPORTED_MEDICATIONS = Domain("medications", ("RXNORM",))
EXPORTED_LABS = Domain("labs", (LOINC_PREFIX,), columns=RESULT_COLUMNS)
EXPORTED_VITALS = Domain(
    "vitals", tuple(VITAL_PREFIXES.values()), columns=RESULT_COLUMNS
)


@dataclass(frozen=True)
class I2b2Options:
    """Options for reading and transforming an i2b2 export.

    Attributes:
        input_format: the format of the exported files, parquet or csv.
        output_format: the format of the output tables, parquet or csv.
        map_drugs: map each RxCUI to its ingredient; disable if the column already contains ingredients.
        aggregate_labs: compute medians; disable if the site sends one result per patient and lab, in which case
            uniqueness is validated.
        write_domains: write each transformed domain before the domains are joined.
        labelled: whether the patient file includes ``outcome``, which is copied to the feature table.
    """

    input_format: str = "parquet"
    output_format: str = "parquet"
    map_drugs: bool = True
    aggregate_labs: bool = True
    write_domains: bool = True
    labelled: bool = False

    def __post_init__(self) -> None:
        require_format(self.input_format)
        require_format(self.output_format)


def connect_warehouse(
    warehouse: Tables,
    store: Store,
    options: I2b2Options,
    cohort: Callable[[], DataFrame],
    hot: HotKeySource | None = None,
) -> DataFrame:
    """Export a warehouse and build features from the export. Labelled exports get outcomes from ``cohort``."""
    warehouse.require([*EXPORTED_TABLES, *TERMINOLOGY])
    export = export_site(
        warehouse,
        store,
        options.input_format,
        outcomes=cohort() if options.labelled else None,
        hot=hot,
    )
    return build_features(export, Terminology(warehouse), store, options)


def export_site(
    warehouse: Tables,
    store: Store,
    file_format: str = "parquet",
    lookback_years: int = 1,
    outcomes: DataFrame | None = None,
    hot: HotKeySource | None = None,
) -> FolderTables:
    """Write the six export files for all index patients, extracting their lookback facts in a single scan.

    If ``outcomes`` is given, the patient file includes a nullable outcome column. ``hot`` identifies skewed keys
    (patients with very many facts); if omitted, the fact table is checked for them first.
    """
    facts, index_visits, patient_details, areas = warehouse.require(EXPORTED_TABLES)
    visits = materialize(deduplicate_index_visits(index_visits))
    patients = visits.join(patient_details, PATIENT, "left")
    domains = (EXPORTED_DIAGNOSES, EXPORTED_MEDICATIONS, EXPORTED_LABS, EXPORTED_VITALS)
    lookback_facts = extract_patient_records(
        facts, visits, domains, lookback_years, hot=hot
    ).frame.drop(*DETAIL_COLUMNS)
    records = Records(materialize(lookback_facts, [DOMAIN_BITMASK_COLUMN]), domains)
    tables = {
        "i2b2_patient_details": patients.select(
            PATIENT, "age_at_encounter_date", *UNINFORMATIVE_CODES
        ),
        "i2b2_labresults": records.of(EXPORTED_LABS),
        "i2b2_diagnoses": records.of(EXPORTED_DIAGNOSES),
        "i2b2_medications": records.of(EXPORTED_MEDICATIONS).select(
            PATIENT, rxcui(col("concept_cd"))
        ),
        "i2b2_bmi_and_bp": records.of(EXPORTED_VITALS),
        "i2b2_cvs": social.join_community_indicators(patients, areas),
    }
    tables = {name: df.toDF(*I2B2_EXPORT[name].names) for name, df in tables.items()}
    if outcomes is not None:
        labels = outcomes.select(*I2B2_LABELS.names)
        tables["i2b2_patient_details"] = tables["i2b2_patient_details"].join(
            labels, PATIENT, "left"
        )
    store.write_all(
        "export",
        {f"{name}.{file_format}": df for name, df in tables.items()},
        file_format,
    )
    return FolderTables(store.spark, store.path("export"), file_format)


def transform_domains(
    export: Tables, terminology: Terminology, options: I2b2Options
) -> dict[str, DataFrame]:
    """Transform each exported table into long-format feature cells, keyed by domain."""
    drugs = export["i2b2_medications"]
    if options.map_drugs:
        drugs = medications.with_ingredient(drugs, terminology.drugs, code="rxcui")
    else:
        drugs = drugs.withColumnRenamed("rxcui", "ingredient")
    conditions = diagnoses.with_phecode_feature(
        export["i2b2_diagnoses"], terminology.icd_lookup
    )
    lab_results = labs.filter_to_model_units(
        export["i2b2_labresults"].toDF(PATIENT, "concept_cd", *RESULT_COLUMNS)
    )
    lab_values = (
        labs.medians(lab_results)
        if options.aggregate_labs
        else labs.get_preaggregated_results(lab_results)
    )
    readings = vitals.get_warehouse_readings(export["i2b2_bmi_and_bp"])
    body_measures = vitals.body_measures(readings, readings)
    blood_pressures = vitals.compute_blood_pressure_means(readings)
    community = social.pivot_indicator_means(export["i2b2_cvs"], PATIENT)
    return {
        "medications": to_cells(
            medications.ingredient_flags(drugs, PATIENT),
            PATIENT,
            features.MED,
            "ingredient",
        ),
        "diagnoses": to_cells(
            diagnoses.phecode_flags(conditions, PATIENT),
            PATIENT,
            features.DX,
            "feature",
        ),
        "labs": to_cells(
            lab_values, PATIENT, features.LAB, "concept_cd", "median_value"
        ),
        "vitals": features.build_vital_cells(body_measures, blood_pressures, PATIENT),
        "community": columns_to_cells(
            community, PATIENT, features.COMMUNITY, social.COMMUNITY_COLUMNS
        ),
        "demographics": features.build_demographic_cells(
            social.clean_demographics(export["i2b2_patient_details"]), PATIENT
        ),
    }


def build_features(
    export: Tables, terminology: Terminology, store: Store, options: I2b2Options
) -> DataFrame:
    """Write and return the feature table: one row per patient with clinical data and no diabetes drugs."""
    export.require(I2B2_EXPORT)
    terminology.tables.require(TERMINOLOGY)
    patients = export["i2b2_patient_details"].select(PATIENT)
    if options.labelled:
        patients = export.open("i2b2_patient_details", I2B2_LABELS)
    domains = transform_domains(export, terminology, options)
    if options.write_domains:
        domains = store.write_all("domains", domains, options.output_format)

    ingredients = domains["medications"].withColumnRenamed("feature", "ingredient")
    membership_sets = {
        "has_data": union_all(
            domains[name] for name in ("medications", "diagnoses", "labs")
        ),
        "treated": medications.filter_by_ingredients(
            ingredients, terminology.diabetes_ingredients
        ),
    }
    flagged = with_membership_flags(patients, PATIENT, membership_sets)
    eligible = flagged.filter(col("has_data") & ~col("treated")).select(
        *patients.columns
    )
    cells = union_all(domains.values())
    feature_table = features.build_feature_table(
        cells, eligible, PATIENT, features.SITE_FEATURES, features.MISSING_VALUE
    )
    return store.write("i2b2_features", feature_table, options.output_format)

"""Jobs that process exports from external sites. See ``I2b2Options`` and ``OmopOptions`` for their ``options``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from cohortloom.clinical.terminology import Terminology
from cohortloom.connectors import i2b2
from cohortloom.connectors.omop import DRUG_METHODS, PERSON, OmopSite
from cohortloom.operators.joins import with_exists_flag
from cohortloom.operators.sets import union_all
from cohortloom.plans.study import Study
from cohortloom.sources.store import Output, Store
from cohortloom.sources.tables import Source, open_tables

# The all-features table matches drugs by name and infers lab units from the data.
ALL_FEATURE_OPTIONS = {
    "feature_set": "all",
    "drug_method": "name",
    "lab_units": "observed",
    "fill_missing": True,
}


def i2b2_connector(
    spark: SparkSession, source: Source, output: Output = None, **options
) -> DataFrame:
    """Export a warehouse's index patients as the six i2b2 files and build the risk model's features from them."""
    i2b2_options = i2b2.I2b2Options(**options)
    warehouse = open_tables(spark, source)
    return i2b2.connect_warehouse(
        warehouse,
        Store(spark, output),
        i2b2_options,
        lambda: Study(spark, warehouse).cohort,
    )


def i2b2_site_features(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    shared: Source | None = None,
    **options,
) -> DataFrame:
    """Build the risk model's features from a folder containing a site's six i2b2 files.

    ``shared`` is the location of the terminology tables and defaults to ``source``.
    """
    i2b2_options = i2b2.I2b2Options(**options)
    terminology = Terminology(open_tables(spark, shared or source))
    export_tables = open_tables(spark, source, i2b2_options.input_format)
    return i2b2.build_features(
        export_tables, terminology, Store(spark, output), i2b2_options
    )


def omop_connector(
    spark: SparkSession, source: Source, output: Output = None, **options
) -> DataFrame:
    """Build the risk model's features from a site's OMOP export and quarantine vital signs with disallowed units."""
    return OmopSite(spark, source, output, **options).build_features()


def omop_all_features(
    spark: SparkSession, source: Source, output: Output = None, **options
) -> DataFrame:
    """Build an all-features training table from an OMOP export, written in wide format and returned in long format."""
    return OmopSite(
        spark, source, output, **{**ALL_FEATURE_OPTIONS, **options}
    ).build_features()


def omop_demographics(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Recode each person's demographic labels and age to the model's codes."""
    return OmopSite(spark, source, **options).demographics()


def omop_census_by_zip(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Clean each person's ZIP code and derive its five community indicators from raw census counts."""
    return OmopSite(spark, source, **options).census()


def omop_unit_check(
    spark: SparkSession, source: Source, output: Output = None, **options
) -> DataFrame:
    """Count rows and persons by vital sign and unit, and quarantine rows with disallowed units."""
    site = OmopSite(spark, source, output, **options)
    site.set_aside_disallowed_units()
    vitals_by_unit = site.vital_rows().groupBy("vital", "unit", "allowed")
    return vitals_by_unit.agg(
        count("*").alias("n_rows"), count_distinct(PERSON).alias("n_persons")
    )


def omop_vitals(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Derive each person's weight, height, BMI and blood pressure."""
    body_measures, blood_pressure = OmopSite(
        spark, source, **options
    ).body_and_pressure()
    return body_measures.join(blood_pressure, PERSON, "full")


def omop_lab_medians(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Compute per-person medians for the model's labs, using only results in the required unit."""
    return (
        OmopSite(spark, source, **options)
        .lab_medians()
        .withColumnRenamed("concept_cd", "lab_code")
    )


def omop_ingredient_flags(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Derive each person's ingredients both by drug code and by drug name, and flag the diabetes drugs."""
    site = OmopSite(spark, source, **options)
    flags = union_all(
        site.ingredients(m).select(PERSON, lit(m).alias("method"), "ingredient")
        for m in DRUG_METHODS
    )
    return with_exists_flag(flags, site.terminology.diabetes_ingredients, "listed")


def omop_diagnosis_flags(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Map each person's conditions to phecode features."""
    return OmopSite(spark, source, **options).diagnosis_flags()

"""Profiling and terminology jobs that cover the whole warehouse, independent of the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.clinical import diagnoses, quality, vitals
from cohortloom.clinical.terminology import Terminology
from cohortloom.operators.profiles import column_profile
from cohortloom.sources.schemas import WAREHOUSE
from cohortloom.sources.tables import Source, open_tables


def code_maps_load(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the raw code-map and code-list files into one lookup table with a single entry per code."""
    return Terminology(open_tables(spark, source)).code_maps


def phecode_lookup(
    spark: SparkSession, source: Source, icd9_crosswalk: bool = True
) -> DataFrame:
    """Map each diagnosis code to its phecode feature, falling back to the code's stem, and count its facts."""
    tables = open_tables(spark, source)
    facts, _ = tables.require(["observation_fact", "code_file_line"])
    lookup = Terminology(tables, icd9_crosswalk).icd_lookup
    return diagnoses.count_facts_by_mapped_code(
        facts.filter(col("concept_cd").startswith("ICD")), lookup
    )


def warehouse_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute row, null and distinct counts for every column of the warehouse tables."""
    return column_profile(
        dict(zip(WAREHOUSE, open_tables(spark, source).require(WAREHOUSE)))
    )


def lab_unit_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the units reported for each lab, with their relative frequencies and value ranges."""
    return quality.profile_lab_units(_read_facts(spark, source))


def vital_sign_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile vital sign codes, units, missing values and extremes to help define plausible ranges."""
    return quality.profile_vital_signs(_read_facts(spark, source))


def weight_outlier_patients(
    spark: SparkSession, source: Source, max_gap: float = 50.0
) -> DataFrame:
    """Return patients whose maximum weight exceeds their own mean by more than ``max_gap``."""
    return vitals.find_weight_outliers(_read_facts(spark, source), max_gap=max_gap)


def approx_code_support(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct patient count per code, as a cheap way to screen candidate features."""
    return quality.estimate_code_support(_read_facts(spark, source))


def approx_lab_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles per lab and unit, as a measure of scale that is robust to outliers."""
    return quality.estimate_lab_quartiles(_read_facts(spark, source))


def _read_facts(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["observation_fact"]

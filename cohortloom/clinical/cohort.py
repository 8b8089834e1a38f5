"""Eligibility rules and outcome labels for the type 2 diabetes cohort.

The rules only need each patient's earliest date for three types of evidence. Facts are aggregated to those dates
before any join, so even a patient with very many facts produces only one row per task, and incremental loads can be
merged by taking the minimum again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohortloom.clinical import PATIENT
from cohortloom.functions.dates import add_years
from cohortloom.functions.logic import any_of, first_matching_label, flag
from cohortloom.functions.text import starts_with_any
from cohortloom.settings import StudySettings

# Diagnosis codes by diabetes type. In ICD-9, the last digit of 250.xx distinguishes type 2 (0, 2) from type 1 (1, 3).
ICD9_DIABETES = "ICD9CM:250"
TYPE2_PREFIXES = ("ICD10CM:E11",)
TYPE2_CODES = tuple(
    f"{ICD9_DIABETES}.{complication}{digit}"
    for complication in range(10)
    for digit in (0, 2)
)
OTHER_DIABETES_PREFIXES = ("ICD10CM:E08", "ICD10CM:E09", "ICD10CM:E13", "ICD9CM:249")
TYPE1_OR_GESTATIONAL_PREFIXES = (
    "ICD10CM:E10",
    "ICD10CM:O24.0",
    "ICD9CM:648.0",
    "ICD9CM:648.8",
)
TYPE1_CODES = tuple(
    f"{ICD9_DIABETES}.{complication}{digit}"
    for complication in range(10)
    for digit in (1, 3)
)

# Maps each HbA1c test to the units that indicate a result is not a percentage.
A1C_INVALID_UNITS = {
    "LOINC:4548-4": ("mg/dL", "mL/min"),
    "LOINC:4549-2": ("mg/dL", "mL/min"),
    "LOINC:17856-6": ("mg/dL",),
}
A1C_CODES = tuple(A1C_INVALID_UNITS)
# HbA1c percentages at or above the first threshold indicate diabetes; those at or above the second are data errors.
A1C_DIABETIC, A1C_IMPLAUSIBLE = 6.5, 20.0

EVIDENCE_DATES = ("first_outcome_date", "first_other_date", "first_type1_date")
EXCLUSIONS = ("prior_onset", "other_diabetes", "type1_or_gestational", "death")
COHORT_COLUMNS = (
    PATIENT,
    "index_start_date",
    "first_outcome_date",
    "age_at_encounter_date",
    "outcome",
    "death_date",
    "zip_cd",
)


def get_diabetes_evidence(facts: DataFrame) -> DataFrame:
    """Return the earliest type 2, other, and type 1/gestational diabetes dates for each patient with evidence."""
    code = col("concept_cd")
    is_type2 = (
        starts_with_any(code, TYPE2_PREFIXES)
        | code.isin(*TYPE2_CODES)
        | _is_diabetic_a1c()
    )
    is_other = starts_with_any(code, OTHER_DIABETES_PREFIXES)
    is_type1_or_gestational = starts_with_any(
        code, TYPE1_OR_GESTATIONAL_PREFIXES
    ) | code.isin(*TYPE1_CODES)
    conditions = zip(EVIDENCE_DATES, (is_type2, is_other, is_type1_or_gestational))
    first_dates = (
        F.min(when(condition, col("start_date"))).alias(name)
        for name, condition in conditions
    )
    # This filter runs on every fact, so match diagnoses by prefix only, which is the cheapest check.
    prefixes = (
        ICD9_DIABETES,
        *TYPE2_PREFIXES,
        *OTHER_DIABETES_PREFIXES,
        *TYPE1_OR_GESTATIONAL_PREFIXES,
    )
    return (
        facts.filter(starts_with_any(code, prefixes) | _is_diabetic_a1c())
        .groupBy(PATIENT)
        .agg(*first_dates)
    )


def merge_evidence(evidence: DataFrame) -> DataFrame:
    """Merge evidence from multiple loads, keeping the earliest dates per patient. The merge is idempotent."""
    return evidence.groupBy(PATIENT).agg(
        *(F.min(name).alias(name) for name in EVIDENCE_DATES)
    )


def deduplicate_index_visits(index_visits: DataFrame) -> DataFrame:
    """Return one index visit per patient, assuming that a patient's repeated rows are exact duplicates."""
    return index_visits.select(
        PATIENT, "index_start_date", "age_at_encounter_date"
    ).distinct()


def screen_patients(
    index_visits: DataFrame,
    patients: DataFrame,
    evidence: DataFrame,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Label each index patient with ``outcome`` and ``exclusion`` (the first matching exclusion rule, or null)."""
    onset = col("first_outcome_date")
    index_date = col("index_start_date")
    death = col("death_date")
    exclusion_rules = (
        onset <= index_date,
        col("first_other_date") <= index_date,
        col("first_type1_date").isNotNull(),
        lit(settings.exclude_deaths)
        & death.isNotNull()
        & (onset.isNull() | (death <= onset)),
    )
    return (
        deduplicate_index_visits(index_visits)
        .join(evidence, PATIENT, "left")
        .join(patients.select(PATIENT, "death_date", "zip_cd"), PATIENT, "left")
        .withColumn(
            "outcome", flag(onset <= add_years(index_date, settings.horizon_years))
        )
        .select(
            *COHORT_COLUMNS,
            first_matching_label(dict(zip(EXCLUSIONS, exclusion_rules))).alias(
                "exclusion"
            ),
        )
    )


def filter_eligible_patients(screened: DataFrame) -> DataFrame:
    """Return the cohort of screened patients who match no exclusion rule."""
    return screened.filter(col("exclusion").isNull()).select(*COHORT_COLUMNS)


def diff_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each patient in either cohort as inserted, deleted, updated or unchanged, with old and new labels."""

    def prefix_labels(cohort: DataFrame, prefix: str) -> DataFrame:
        return cohort.select(
            PATIENT,
            *(col(c).alias(f"{prefix}_{c}") for c in ("outcome", "first_outcome_date")),
        )

    change_type = (
        when(col("old_outcome").isNull(), "inserted")
        .when(col("new_outcome").isNull(), "deleted")
        .when(
            col("old_first_outcome_date").eqNullSafe(col("new_first_outcome_date")),
            "unchanged",
        )
        .otherwise("updated")
    )
    label_columns = (
        "old_outcome",
        "new_outcome",
        "old_first_outcome_date",
        "new_first_outcome_date",
    )
    joined = prefix_labels(old, "old").join(prefix_labels(new, "new"), PATIENT, "full")
    return joined.select(PATIENT, change_type.alias("change_type"), *label_columns)


def _is_diabetic_a1c() -> Column:
    code = col("concept_cd")
    value = col("nval_num")
    unit = col("units_cd")
    is_percentage = any_of(
        (code == a1c_code) & ~unit.isin(*units)
        for a1c_code, units in A1C_INVALID_UNITS.items()
    )
    return (
        value.isNotNull()
        & (value >= A1C_DIABETIC)
        & (value < A1C_IMPLAUSIBLE)
        & is_percentage
    )

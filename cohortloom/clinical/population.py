"""Cohort summaries: composition, attrition and data quality checks for excluding patients from training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    year,
)

from cohortloom.clinical import PATIENT
from cohortloom.clinical.cohort import EXCLUSIONS
from cohortloom.functions.codes import bare_code
from cohortloom.functions.demographics import RACE_LABELS, age_band, age_group
from cohortloom.functions.logic import first_matching_label, flag, recode
from cohortloom.functions.text import fill_null_with_label
from cohortloom.operators.sets import stack_values, with_membership_flags

TRAINING_FLAGS = ("no_followup", "early_dropout", "sparse_record")


def compute_attrition(
    screened: DataFrame,
    required: Mapping[str, DataFrame],
    excluded: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the patients removed and remaining at each step, starting from all index patients.

    The cohort's exclusion criteria are applied first. Later steps remove patients missing from each ``required``
    set, then patients present in each ``excluded`` set.
    """
    removal_conditions = {
        **{rule: col("exclusion") == rule for rule in EXCLUSIONS},
        **{step: ~col(step) for step in required},
        **{step: col(step) for step in excluded},
    }
    retained_sentinel = lit(len(removal_conditions) + 1)
    removed_at = coalesce(
        first_matching_label(dict(enumerate(removal_conditions.values(), start=1))),
        retained_sentinel,
    )
    patients = with_membership_flags(
        screened, PATIENT, {**required, **excluded}
    ).select(removed_at.alias("removed_at"))
    step_structs = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("step_name"),
            count_if(col("removed_at") == step).alias("n_removed"),
            count_if(col("removed_at") > step).alias("n_remaining"),
        )
        for step, name in enumerate(["index_patients", *removal_conditions])
    ]
    return patients.agg(array(*step_structs).alias("steps")).select(inline("steps"))


def compute_demographic_distribution(
    cohort: DataFrame, patients: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute patient count, positive count and cohort percentage per raw code of the demographic ``attributes``."""
    code_exprs = {
        attribute: fill_null_with_label(bare_code(col(attribute)))
        for attribute in attributes
    }
    counts = (
        cohort.select(PATIENT, "outcome")
        .join(patients, PATIENT, "left")
        .select("outcome", stack_values(code_exprs, "attribute", "code"))
        .groupBy("attribute", "code")
        .agg(count("*").alias("n_patients"), F.sum("outcome").alias("n_positive"))
    )
    label = when(col("attribute") == "race_cd", recode(col("code"), RACE_LABELS)).alias(
        "label"
    )
    percentage = (
        100
        * col("n_patients")
        / F.sum("n_patients").over(Window.partitionBy("attribute"))
    )
    return counts.select(
        "attribute",
        "code",
        label,
        "n_patients",
        "n_positive",
        percentage.alias("percentage"),
    )


def count_onsets_by_year(cohort: DataFrame) -> DataFrame:
    """Count onsets per calendar year, split by whether they fall within the prediction horizon."""
    return (
        cohort.filter(col("first_outcome_date").isNotNull())
        .groupBy(year("first_outcome_date").alias("onset_year"))
        .agg(
            count("*").alias("n_patients"),
            count_if(col("outcome") == 1).alias("n_within_five_years"),
            count_if(col("outcome") == 0).alias("n_later"),
        )
    )


def assign_presence_strata(
    cohort: DataFrame, extracts: Mapping[str, DataFrame]
) -> DataFrame:
    """Assign each patient a ``presence`` bit string (one bit per extract) and a ``stratum`` that adds the age band."""
    presence = concat(*(flag(col(name)).cast("string") for name in extracts))
    flagged = with_membership_flags(cohort, PATIENT, extracts).select(
        PATIENT,
        "outcome",
        presence.alias("presence"),
        age_group(col("age_at_encounter_date")).alias("age_group"),
    )
    return flagged.withColumn(
        "stratum", concat_ws("_", age_band(col("age_group")), "presence")
    ).drop("age_group")


def find_sparse_records(completeness: DataFrame) -> DataFrame:
    """Return patients with exactly one feature and neither BMI nor systolic pressure."""
    no_vitals = col("bmi").isNull() & col("median_systolic_value").isNull()
    return completeness.filter((col("total_feature_count") == 1) & no_vitals)

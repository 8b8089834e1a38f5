"""Error analysis: profile the patients that a model misclassifies.

``classified_df`` holds scored patients with their ``error_class``; ``completeness_df`` holds each patient's feature
counts with outcome, demographics and vital signs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, explode, lit

from cohortloom.clinical import PATIENT
from cohortloom.clinical.vitals import PRESSURE_COLUMNS
from cohortloom.evaluation import MODEL
from cohortloom.functions.demographics import fill_null_with_unknown
from cohortloom.functions.logic import all_matching_labels
from cohortloom.functions.text import starts_with_any
from cohortloom.operators.histograms import fixed_width_histogram
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.profiles import describe
from cohortloom.operators.sets import stack_values

FEATURE_COUNT_COLUMN = "total_feature_count"
# Records with at most this many features count as sparse.
LOW_FEATURE_THRESHOLD = 5
# Predictions with a probability outside this range count as high-confidence.
LOW_CONFIDENCE_RANGE = (0.1, 0.9)

# Diagnosis codes indicating that a false positive actually has diabetes.
DIABETES_PREFIXES = ("ICD10CM:E10", "ICD10CM:E11")
DIABETES_CODES = ("ICD10CM:O24.429",)


def confident_cases(classified_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return high-confidence predictions with each patient's feature count."""
    confident_df = classified_df.filter(
        ~col("probability").between(*LOW_CONFIDENCE_RANGE)
    ).join(counts_df, PATIENT, "left")
    return confident_df.select(
        MODEL,
        PATIENT,
        "error_class",
        "probability",
        coalesce(FEATURE_COUNT_COLUMN, lit(0)).alias(FEATURE_COUNT_COLUMN),
    )


def with_error_class(
    patients_df: DataFrame, classified_df: DataFrame, model: str
) -> DataFrame:
    """Add the given model's ``error_class``, which is null for patients it did not score."""
    return patients_df.join(
        classified_df.filter(col(MODEL) == model).select(PATIENT, "error_class"),
        PATIENT,
        "left",
    )


def feature_count_histogram(patients_df: DataFrame, bin_width: int = 3) -> DataFrame:
    """Compute feature count histograms for all patients, each outcome, false positives and false negatives."""
    populations = {
        "all": lit(True),
        **{f"outcome_{outcome}": col("outcome") == outcome for outcome in (0, 1)},
        **{name: col("error_class") == name for name in ("FP", "FN")},
    }
    exploded_df = patients_df.select(
        FEATURE_COUNT_COLUMN,
        explode(all_matching_labels(populations)).alias("population"),
    )
    return fixed_width_histogram(
        exploded_df, col(FEATURE_COUNT_COLUMN), bin_width, ["population"]
    )


def low_feature_crosstab(patients_df: DataFrame) -> DataFrame:
    """Count patients with at most 1, 2, ... features for each outcome, gender and error class, with group totals."""
    attributes = {
        "outcome": col("outcome").cast("string"),
        "gender_cd": fill_null_with_unknown(col("gender_cd")),
        "error_class": col("error_class"),
    }
    limits = range(1, LOW_FEATURE_THRESHOLD + 1)
    group_counts_df = (
        patients_df.select(
            FEATURE_COUNT_COLUMN, stack_values(attributes, "attribute", "group_value")
        )
        .filter(col("group_value").isNotNull())
        .groupBy("attribute", "group_value")
        .agg(
            count("*").alias("n_group"),
            *(
                count_if(col(FEATURE_COUNT_COLUMN) <= n).alias(f"up_to_{n}")
                for n in limits
            ),
        )
    )
    counts_by_limit = stack_values(
        {n: col(f"up_to_{n}") for n in limits}, "max_features", "n_patients"
    )
    return group_counts_df.select(
        "attribute", "group_value", counts_by_limit, "n_group"
    )


def summarise_record_quality(patients_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's size, mean feature count, and counts of patients with few features or no BMI."""
    return patients_df.groupBy(*keys).agg(
        count("*").alias("n_patients"),
        avg(FEATURE_COUNT_COLUMN).alias("mean_feature_count"),
        count_if(col(FEATURE_COUNT_COLUMN) <= LOW_FEATURE_THRESHOLD).alias(
            "n_few_features"
        ),
        count_if(col("bmi").isNull()).alias("n_without_bmi"),
    )


def summarise_sparse_records(completeness_df: DataFrame) -> DataFrame:
    """Compute summary statistics for patients with few features and no BMI, grouped by whether sex is missing."""
    sparse_df = completeness_df.filter(
        col("bmi").isNull() & (col(FEATURE_COUNT_COLUMN) <= LOW_FEATURE_THRESHOLD)
    )
    count_cols = (
        "lab_feature_count",
        "med_feature_count",
        "dx_feature_count",
        FEATURE_COUNT_COLUMN,
    )
    summary_cols = [*count_cols, "outcome", "age_at_encounter_date", *PRESSURE_COLUMNS]
    return describe(
        sparse_df.withColumn("sex_missing", col("sex_cd").isNull()),
        ["sex_missing"],
        summary_cols,
    )


def compute_bmi_histogram(
    classified_df: DataFrame, bmi_df: DataFrame, bin_width: int = 3
) -> DataFrame:
    """Compute BMI histograms per model and error class, using the same bins for all four classes."""
    bins_df = fixed_width_histogram(
        classified_df.join(bmi_df, PATIENT),
        col("bmi"),
        bin_width,
        [MODEL],
        ["error_class"],
    )
    return bins_df.withColumn("bin_start", col("bin_start").cast("int"))


def get_false_positive_diabetes_codes(
    classified_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Return the diabetes diagnoses of each model's false positives, regardless of date."""
    code = col("concept_cd")
    false_positives_df = classified_df.filter(col("error_class") == "FP").select(
        PATIENT, MODEL
    )
    diagnoses_df = facts_df.filter(
        starts_with_any(code, DIABETES_PREFIXES) | code.isin(*DIABETES_CODES)
    )
    return join_lookup(diagnoses_df, false_positives_df, PATIENT).select(
        MODEL, PATIENT, "concept_cd", "start_date"
    )

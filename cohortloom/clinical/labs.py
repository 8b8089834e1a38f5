"""Clean and aggregate lab results, given as rows with ``concept_cd``, ``nval_num`` and ``units_cd``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    first,
    greatest,
    least,
    lit,
    raise_error,
    struct,
    try_divide,
    when,
)

from cohortloom.clinical import PATIENT
from cohortloom.functions.codes import LOINC_PREFIX
from cohortloom.functions.logic import any_of
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.order_statistics import exact_median
from cohortloom.operators.sets import fill_missing_counts
from cohortloom.operators.sizing import HotKeySource
from cohortloom.settings import StudySettings
from cohortloom.sources.code_files import EXPERT_LABS, get_source_codes

# Minimum number of results needed to reliably identify a lab's main unit.
MIN_RESULTS_FOR_OUTLIER_CHECK = 50
# Means whose ratio lies outside these bounds differ by an order of magnitude.
SAME_MAGNITUDE_RANGE = (0.1, 10.0)

# Required unit for each lab that the risk model accepts from other sites; None allows any unit.
MODEL_LAB_UNITS = {
    "LOINC:2085-9": "mg/dL",
    "LOINC:2345-7": "mg/dL",
    "LOINC:74774-1": "mg/dL",
    "LOINC:27353-2": "mg/dL",
    "LOINC:9318-7": "ug/mg{creat}",
    "LOINC:62238-1": "mL/min/{1.73_m2}",
    "LOINC:4548-4": None,
    "LOINC:17856-6": None,
}

# Sort key that orders a lab's results from oldest to latest, including tie-breakers.
RECENCY_ORDER_COLUMNS = ("start_date", "encounter_num", "nval_num")


def filter_numeric_results(facts: DataFrame) -> DataFrame:
    """Filter facts to lab results with a numeric value."""
    return facts.filter(
        col("concept_cd").startswith("LOINC") & col("nval_num").isNotNull()
    )


def find_unit_outliers(results: DataFrame) -> DataFrame:
    """Return the (lab, unit) pairs whose mean is outside the min-max range of the lab's most frequent unit."""
    low, high = F.min("nval_num"), F.max("nval_num")
    # Clamp the mean to [min, max]: floating-point error when averaging equal values could cause a false outlier.
    clamped_mean = least(greatest(avg("nval_num"), low), high)
    unit_stats = (
        results.filter(col("units_cd").isNotNull())
        .groupBy("concept_cd", "units_cd")
        .agg(
            count("*").alias("n_rows"),
            clamped_mean.alias("unit_mean"),
            low.alias("low"),
            high.alias("high"),
        )
    )
    lab_window = Window.partitionBy("concept_cd").orderBy(desc("n_rows"), "units_cd")
    lab_window = lab_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    main_columns = {
        "main_unit": "units_cd",
        "main_min": "low",
        "main_max": "high",
        "main_mean": "unit_mean",
    }
    main_unit_stats = (
        first(column).over(lab_window).alias(name)
        for name, column in main_columns.items()
    )
    comparison = unit_stats.select(
        "*", F.sum("n_rows").over(lab_window).alias("lab_rows"), *main_unit_stats
    )
    is_out_of_range = ~col("unit_mean").between(col("main_min"), col("main_max"))
    scale_differs = coalesce(
        ~try_divide("main_mean", "unit_mean").between(*SAME_MAGNITUDE_RANGE), lit(True)
    )
    outliers = comparison.filter(
        (col("lab_rows") >= MIN_RESULTS_FOR_OUTLIER_CHECK) & is_out_of_range
    )
    return outliers.select(
        "concept_cd",
        "units_cd",
        "n_rows",
        "unit_mean",
        *main_columns,
        scale_differs.alias("far_off"),
    )


def remove_unit_outliers(results: DataFrame) -> DataFrame:
    """Drop results reported in an outlier unit. Results with a null unit are kept."""
    join_keys = ["concept_cd", "units_cd"]
    return join_lookup(
        results, find_unit_outliers(results).select(*join_keys), join_keys, "left_anti"
    )


def filter_to_model_units(results: DataFrame) -> DataFrame:
    """Keep results for the risk model's labs that have a value in the required unit."""
    code = col("concept_cd")
    unit = col("units_cd")
    filters = (
        (code == lab) & (unit == required) if required else code == lab
        for lab, required in MODEL_LAB_UNITS.items()
    )
    return results.filter(any_of(filters) & col("nval_num").isNotNull())


def medians(
    results: DataFrame, key: str = PATIENT, hot: HotKeySource | None = None
) -> DataFrame:
    """Compute the exact ``median_value`` per patient and lab. ``hot`` supplies the skewed patient keys."""
    return exact_median(results, [key, "concept_cd"], "nval_num", "median_value", hot)


def get_preaggregated_results(results: DataFrame, key: str = PATIENT) -> DataFrame:
    """Return a site's pre-aggregated results as ``median_value``. Duplicate (patient, lab) keys fail the query."""
    duplicate_error = raise_error(
        concat(lit("a patient has several results of "), "concept_cd")
    )
    value = when(count("*") == 1, F.max("nval_num")).otherwise(duplicate_error)
    return results.groupBy(key, "concept_cd").agg(value.alias("median_value"))


def latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result per patient and lab."""
    latest = results.groupBy(PATIENT, "concept_cd").agg(
        F.max(struct(*RECENCY_ORDER_COLUMNS, "units_cd", "lab_name")).alias("row")
    )
    detail_columns = ("encounter_num", "start_date", "lab_name", "nval_num", "units_cd")
    return latest.select(
        PATIENT, "concept_cd", *(f"row.{name}" for name in detail_columns)
    )


def means(results: DataFrame) -> DataFrame:
    """Compute the mean value and result count per patient and lab."""
    grouped = results.groupBy(PATIENT, "concept_cd", "lab_name")
    return grouped.agg(
        avg("nval_num").alias("mean_value"), count("*").alias("n_results")
    )


def summarise_lab_history(results: DataFrame) -> DataFrame:
    """Return the latest, oldest and mean value per patient and lab."""
    return results.groupBy(PATIENT, "concept_cd", "lab_name").agg(
        F.max(struct(*RECENCY_ORDER_COLUMNS))["nval_num"].alias("latest_value"),
        F.min(struct(*RECENCY_ORDER_COLUMNS))["nval_num"].alias("oldest_value"),
        avg("nval_num").alias("mean_value"),
    )


def compute_feature_values(
    results: DataFrame,
    settings: StudySettings = StudySettings(),
    hot: HotKeySource | None = None,
) -> DataFrame:
    """Clean and aggregate results to one ``value`` per patient and lab, as configured in ``settings``."""
    aggregate, value_column = {
        "median": (partial(medians, hot=hot), "median_value"),
        "mean": (means, "mean_value"),
        "latest": (latest_results, "nval_num"),
    }[settings.lab_summary]
    cleaned = remove_unit_outliers(results) if settings.clean_lab_units else results
    return aggregate(cleaned).select(
        PATIENT, "concept_cd", col(value_column).alias("value")
    )


def expert_labs(code_maps: DataFrame) -> DataFrame:
    """Return the ``concept_cd`` of each lab on the clinician-curated list."""
    return get_source_codes(code_maps, EXPERT_LABS).select(
        concat(lit(LOINC_PREFIX), "source_code").alias("concept_cd")
    )


def compute_lab_list_coverage(results: DataFrame, lab_codes: DataFrame) -> DataFrame:
    """Count the results and patients for each lab in ``lab_codes``. Labs missing from the data get zero counts."""
    by_lab = join_lookup(results, lab_codes, "concept_cd", "left_semi").groupBy(
        "concept_cd"
    )
    counts = by_lab.agg(
        count("*").alias("n_results"), count_distinct(PATIENT).alias("n_patients")
    )
    return fill_missing_counts(counts, lab_codes)

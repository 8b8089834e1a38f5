"""Data quality profiles of the full fact table, used to identify where cleaning rules are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    sort_array,
)

from cohortloom.clinical import PATIENT
from cohortloom.clinical.labs import filter_numeric_results
from cohortloom.functions.text import fill_null_with_label
from cohortloom.operators.profiles import QUARTILES

# A HyperLogLog sketch with 2**SKETCH_BITS registers estimates distinct counts with a standard error of 1.6%.
SKETCH_BITS = 12
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile_lab_units(facts: DataFrame) -> DataFrame:
    """Compute row and patient counts, value range, mean and share of the lab's rows for each lab and unit."""
    unit_stats = (
        _get_results_with_unit_labels(facts)
        .groupBy("concept_cd", "units_cd")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(PATIENT).alias("n_patients"),
            F.min("nval_num").alias("min_value"),
            F.max("nval_num").alias("max_value"),
            avg("nval_num").alias("mean_value"),
        )
    )
    return unit_stats.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("concept_cd"))
    )


def estimate_lab_quartiles(facts: DataFrame) -> DataFrame:
    """Estimate quartiles per lab and unit using bounded-size sketches that are merged across tasks."""
    quartiles = percentile_approx(
        "nval_num", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _get_results_with_unit_labels(facts)
        .groupBy("concept_cd", "units_cd")
        .agg(
            count("*").alias("n_rows"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def profile_vital_signs(facts: DataFrame) -> DataFrame:
    """Compute row, patient and null counts, value range and distinct units for each vital sign code."""
    vitals = facts.filter(col("concept_cd").startswith("VIT|"))
    stats = vitals.groupBy("concept_cd").agg(
        count("*").alias("n_rows"),
        count_distinct(PATIENT).alias("n_patients"),
        count_if(col("nval_num").isNull()).alias("n_null"),
        F.min("nval_num").alias("min_value"),
        F.max("nval_num").alias("max_value"),
    )
    # Aggregate units separately: combined with count_distinct, collect_set would keep a buffer for every patient.
    units = vitals.groupBy("concept_cd").agg(
        sort_array(collect_set("units_cd")).alias("units")
    )
    return stats.join(units, "concept_cd")


def estimate_code_support(facts: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct patient count for each code."""
    approx_patients = hll_sketch_estimate(hll_sketch_agg(PATIENT, SKETCH_BITS))
    return facts.groupBy("concept_cd").agg(
        count("*").alias("n_rows"), approx_patients.alias("approx_patients")
    )


def _get_results_with_unit_labels(facts: DataFrame) -> DataFrame:
    return filter_numeric_results(facts).withColumn(
        "units_cd", fill_null_with_label(col("units_cd"))
    )

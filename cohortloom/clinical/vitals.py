"""Weight, height, BMI and blood pressure per patient."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from cohortloom.clinical import PATIENT
from cohortloom.functions.logic import any_of
from cohortloom.functions.measures import VITAL_PREFIXES, bmi, is_in_plausible_range
from cohortloom.operators.order_statistics import exact_median, most_frequent
from cohortloom.operators.sizing import HotKeySource

BODY_COLUMNS = ("mode_height", "median_weight", "bmi")
# These columns hold means, but the trained models depend on the "median_" names.
PRESSURE_COLUMNS = ("median_diastolic_value", "median_systolic_value")

# Tolerance for floating-point rounding error in weight comparisons.
WEIGHT_TOLERANCE = 1e-6


class VitalReadings(NamedTuple):
    """Vital sign rows with their patient key, value in the model's unit, and a filter predicate per vital sign.

    The predicates in ``tests`` use the raw source columns so that they can be pushed down to the file scan.
    """

    frame: DataFrame
    key: str
    value: Column
    tests: Mapping[str, Column]

    def plausible(self, vital: str) -> Column:
        return self.tests[vital] & is_in_plausible_range(self.value, vital)


def get_warehouse_readings(facts: DataFrame, vital: str | None = None) -> VitalReadings:
    """Wrap facts as readings of ``vital``, or infer the vital sign from each concept code if none is given."""
    code_predicates = {
        name: col("concept_cd").startswith(prefix)
        for name, prefix in VITAL_PREFIXES.items()
    }
    return VitalReadings(
        facts,
        PATIENT,
        col("nval_num"),
        {vital: lit(True)} if vital else code_predicates,
    )


def body_measures(
    weights: VitalReadings, heights: VitalReadings, hot: HotKeySource | None = None
) -> DataFrame:
    """Compute each patient's median weight, modal height and BMI from plausible readings.

    A patient needs at least one plausible weight and one height reading. If no height is plausible, height and BMI
    are null. ``hot`` identifies skewed keys (patients with very many facts).
    """
    key = weights.key
    weight_values = weights.frame.filter(weights.plausible("weight")).select(
        key, weights.value.alias("weight")
    )
    height = when(is_in_plausible_range(heights.value, "height"), heights.value).alias(
        "height"
    )
    height_values = heights.frame.filter(heights.tests["height"]).select(key, height)
    modes = most_frequent(height_values, [key], "height", "mode_height")
    medians = exact_median(weight_values, [key], "weight", "median_weight", hot)
    return modes.join(medians, key).withColumn(
        "bmi", bmi(col("median_weight"), col("mode_height"))
    )


def compute_blood_pressure_means(readings: VitalReadings) -> DataFrame:
    """Compute the means of plausible diastolic and systolic readings for each patient who has either."""
    predicates = dict(
        zip(PRESSURE_COLUMNS, map(readings.plausible, ("diastolic", "systolic")))
    )
    mean_exprs = (
        avg(when(predicate, readings.value)).alias(name)
        for name, predicate in predicates.items()
    )
    return (
        readings.frame.filter(any_of(predicates.values()))
        .groupBy(readings.key)
        .agg(*mean_exprs)
    )


def find_weight_outliers(
    facts: DataFrame, min_readings: int = 3, max_gap: float = 50.0
) -> DataFrame:
    """Find patients with at least ``min_readings`` weights whose maximum exceeds the mean by more than ``max_gap``."""
    weights = facts.filter(
        col("concept_cd").startswith(VITAL_PREFIXES["weight"])
        & col("nval_num").isNotNull()
    )
    weight_stats = weights.groupBy(PATIENT).agg(
        count("*").alias("n_weights"),
        avg("nval_num").alias("mean_value"),
        F.min("nval_num").alias("min_value"),
        F.max("nval_num").alias("max_value"),
    )
    gap = col("max_value") - col("mean_value")
    return weight_stats.filter(
        (col("n_weights") >= min_readings) & (gap > max_gap + WEIGHT_TOLERANCE)
    )

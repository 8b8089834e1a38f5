"""Model performance by patient subgroup, and fairness gaps between subgroups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from cohortloom.clinical import PATIENT
from cohortloom.clinical.cohort import A1C_CODES
from cohortloom.evaluation import MODEL, confusion, ranking
from cohortloom.functions import rates
from cohortloom.functions.codes import bare_code
from cohortloom.functions.dates import clock_time, years_since
from cohortloom.functions.demographics import UNKNOWN, fill_null_with_unknown
from cohortloom.functions.logic import all_matching_labels
from cohortloom.operators.sets import stack_values

GROUP_KEYS = (MODEL, "attribute", "group_value")

# Uninformative race codes, and groups that are too small to report separately.
UNKNOWN_RACES = ("NI", "OT", "UN")
RESIDUAL_RACES = ("06", "07", UNKNOWN)

# The day after the last index visit, the calendar boundaries of the onset periods, and an early cutoff date.
FOLLOWUP_START = "2017-04-01"
PERIOD_BOUNDS = (
    "2016-04-01",
    "2018-04-01",
    "2019-04-01",
    "2020-04-01",
    "2021-04-01",
    "2022-04-01",
)
EARLY_CUTOFF = "2019-04-01"
ONSET_YEARS = range(1, 6)

# HbA1c thresholds (%): normal below the first, prediabetic up to the second, high above the third.
A1C_PREDIABETIC_FROM = 5.7
A1C_PREDIABETIC_TO = 6.4
A1C_HIGH_ABOVE = 6.5


def compute_group_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's size, rates and ROC AUC. A rate is null if the outcome class it needs is absent."""
    metrics = rates.rates_or_null(
        "accuracy", "selection_rate", "sensitivity", "specificity"
    )
    return ranking.summarise_scores(scored_df, keys).select(
        *keys, rates.total().alias("n"), "n_positive", *metrics, "roc_auc"
    )


def unpivot_demographics(
    scored_df: DataFrame, demographics_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join demographics to the scored rows and unpivot them into ``attribute`` and ``group_value`` columns."""
    unpivot_expr = stack_values(
        {attribute: fill_null_with_unknown(col(attribute)) for attribute in attributes},
        "attribute",
        "group_value",
    )
    return scored_df.join(demographics_df, PATIENT).select(
        *scored_df.columns, unpivot_expr
    )


def subgroup_metrics(scored_df: DataFrame, demographics_df: DataFrame) -> DataFrame:
    """Compute each model's metrics by race, gender and age group."""
    return compute_group_metrics(
        unpivot_demographics(
            scored_df, demographics_df, ["race_cd", "gender_cd", "age_group"]
        ),
        GROUP_KEYS,
    )


def compute_fairness_gaps_by_attribute(
    scored_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Compute each model's fairness gaps by race and by gender."""
    unpivoted_df = unpivot_demographics(
        scored_df, demographics_df, ["race_cd", "gender_cd"]
    )
    return fairness_gaps(
        confusion.compute_confusion_matrix(unpivoted_df, GROUP_KEYS),
        [MODEL, "attribute"],
    )


def fairness_gaps(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute demographic parity and equalised odds from subgroup confusion matrices, ignoring undefined rates."""

    def rate_gap(name: str) -> Column:
        return F.max(rates.rate(name)) - F.min(rates.rate(name))

    selection_rate = rates.rate("selection_rate")
    return confusion_df.groupBy(*keys).agg(
        count("*").cast("int").alias("n_groups"),
        rate_gap("selection_rate").alias("parity_difference"),
        try_divide(F.min(selection_rate), F.max(selection_rate)).alias("parity_ratio"),
        greatest(rate_gap("sensitivity"), rate_gap("specificity")).alias(
            "odds_difference"
        ),
    )


def compute_collapsed_race_metrics(
    scored_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Compute metrics by race, collapsing residual groups into one row of summed counts and unweighted mean rates."""
    code = bare_code(col("race_cd"))
    race = fill_null_with_unknown(when(~code.isin(*UNKNOWN_RACES), code))
    with_race_df = scored_df.join(patients_df, PATIENT, "left").withColumn("race", race)
    race_group = (
        when(col("race").isin(*RESIDUAL_RACES), "collapsed")
        .otherwise(col("race"))
        .alias("race")
    )
    sums = (F.sum(name).alias(name) for name in ("n", "n_positive"))
    means = (
        avg(name).alias(name) for name in ("sensitivity", "specificity", "roc_auc")
    )
    return (
        compute_group_metrics(with_race_df, [MODEL, "race"])
        .groupBy(MODEL, race_group)
        .agg(*sums, *means)
    )


def compute_onset_slice_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute metrics for overlapping ``first_outcome_date`` slices: follow-up year, period, late onset, pre-cutoff."""
    onset = col("first_outcome_date")
    is_positive = col("outcome") == 1
    onset_year = when(
        onset.isNotNull(),
        greatest(floor(years_since(FOLLOWUP_START, onset)) + 1, lit(1)),
    )
    slices = {f"year_{number}": onset_year == number for number in ONSET_YEARS}
    for number, (start, end) in enumerate(
        pairwise(map(clock_time, PERIOD_BOUNDS)), start=1
    ):
        slices[f"period_{number}"] = is_positive & (onset >= start) & (onset < end)
    slices["late_onset"] = ~is_positive & onset.isNotNull()
    slices["before_cutoff"] = onset.isNull() | (onset < clock_time(EARLY_CUTOFF))
    sliced_df = scored_df.withColumn("slice_name", explode(all_matching_labels(slices)))
    return compute_group_metrics(sliced_df, [MODEL, "slice_name"]).drop(
        "n_positive", "selection_rate"
    )


def compute_a1c_stratum_rates(
    scored_df: DataFrame, lab_results_df: DataFrame
) -> DataFrame:
    """Compute the confusion matrix and rates for patients with any normal, any prediabetic or any high HbA1c result."""
    value = col("nval_num")
    levels = {
        "normal": value < A1C_PREDIABETIC_FROM,
        "prediabetic": value.between(A1C_PREDIABETIC_FROM, A1C_PREDIABETIC_TO),
        "high": value > A1C_HIGH_ABOVE,
    }
    a1c_df = lab_results_df.filter(col("concept_cd").isin(*A1C_CODES))
    strata_df = a1c_df.select(
        PATIENT, explode(all_matching_labels(levels)).alias("stratum")
    ).distinct()
    confusion_df = confusion.compute_confusion_matrix(
        scored_df.join(strata_df, PATIENT), [MODEL, "stratum"]
    )
    return confusion_df.select(
        "*", *rates.rates_or_zero("accuracy", *confusion.CLASS_RATES)
    )

"""Model explanations: feature importance and per-patient feature contributions to predicted risk."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    avg,
    col,
    exp,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from cohortloom.clinical import PATIENT
from cohortloom.evaluation import ranking
from cohortloom.learning.inputs import VECTOR_COLUMN
from cohortloom.learning.models import RiskModel
from cohortloom.operators.shuffling import with_permuted_column
from cohortloom.sources.literals import literal_table
from cohortloom.sources.scratch import materialize

# Sentinel feature name for the baseline rows, in which no feature is permuted.
UNSHUFFLED = ""


def compute_odds_ratios(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return a logistic model's coefficients and intercept with odds ratios; empty unless trained on both outcomes."""
    terms = []
    if model.pipeline is not None:
        fitted = model.classifier
        terms = [
            *zip(model.inputs.features, fitted.coefficients.toArray().tolist()),
            ("intercept", fitted.intercept),
        ]
    rows = [
        (feature, coefficient, math.exp(coefficient)) for feature, coefficient in terms
    ]
    return literal_table(
        spark, rows, "feature string, coefficient double, odds_ratio double"
    )


def compute_linear_contributions(model: RiskModel, patients: DataFrame) -> DataFrame:
    """Return a ``contributions`` array per patient: each coefficient times its mean-centred input."""
    if model.pipeline is None:
        return create_empty_contributions(patients)
    prepared_df = model.prepare(patients)
    means = (
        prepared_df.agg(Summarizer.mean(col(VECTOR_COLUMN)))
        .first()[0]
        .toArray()
        .tolist()
    )
    coefficients = model.classifier.coefficients.toArray().tolist()
    inputs_df = prepared_df.select(
        PATIENT, vector_to_array(col(VECTOR_COLUMN)).alias("inputs")
    )
    terms = (
        weight * (col("inputs")[i] - mean)
        for i, (weight, mean) in enumerate(zip(coefficients, means))
    )
    return inputs_df.select(PATIENT, array(*terms).alias("contributions"))


def create_empty_contributions(patients: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the contributions schema."""
    return literal_table(
        patients.sparkSession, [], f"{PATIENT} long, contributions array<double>"
    )


def rank_contributions(contributions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode to one row per patient and feature, with the odds factor and per-patient rank by absolute contribution.

    Contributions are sorted within each row's array to avoid a shuffle. Other columns are preserved.
    """

    def build_entry(value: Column, name: Column) -> Column:
        return struct(
            (-F.abs(value)).alias("order"),
            name.alias("feature"),
            value.alias("contribution"),
        )

    other_cols = [name for name in contributions.columns if name != "contributions"]
    entries = zip_with("contributions", lit(list(features)), build_entry)
    ranked_df = contributions.select(
        *other_cols, posexplode(sort_array(entries)).alias("position", "entry")
    )
    return ranked_df.select(
        *other_cols,
        "entry.feature",
        "entry.contribution",
        exp("entry.contribution").alias("odds_factor"),
        (col("position") + 1).alias("contribution_rank"),
    )


def summarise_contributions(ranked_df: DataFrame) -> DataFrame:
    """Return each feature's mean absolute contribution across all patients."""
    return ranked_df.groupBy("feature").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution")
    )


def build_importance_report(
    model: RiskModel, test_df: DataFrame, seed: int
) -> DataFrame:
    """Report a tree model's built-in importance and permutation importance (drop in ROC AUC) for each feature.

    All permuted versions of the test set are scored and ranked in one job. Features that no tree uses are skipped, as
    they cannot affect a score. The baseline score is reused when a permutation leaves a patient's value unchanged.
    """
    importances = dict(zip(model.inputs.features, model.importances()))
    used_features = [
        feature for feature, importance in importances.items() if importance > 0
    ]
    paired_df = with_permuted_column(
        test_df, PATIENT, struct(*model.inputs.features), "giver", test_df.count(), seed
    )
    is_changed = {
        name: ~col(name).eqNullSafe(col("giver")[name]) for name in used_features
    }
    flagged_df = paired_df.select(
        "outcome",
        *model.inputs.features,
        "giver",
        _get_matching_names(is_changed).alias("changed"),
    )
    baseline_df = materialize(model.score(flagged_df))
    unchanged_col = explode(
        array_except(lit([UNSHUFFLED, *used_features]), "changed")
    ).alias("shuffled")
    unchanged_df = baseline_df.select(unchanged_col, "outcome", "probability")
    changed_df = baseline_df.withColumn("shuffled", explode("changed")).drop(
        "changed", "probability"
    )
    permuted_cols = {
        name: when(col("shuffled") == name, col("giver")[name]).otherwise(col(name))
        for name in used_features
    }
    scores_df = (
        model.score(changed_df.withColumns(permuted_cols))
        .select(*unchanged_df.columns)
        .union(unchanged_df)
    )
    aucs = dict(
        ranking.summarise_scores(scores_df, ["shuffled"])
        .select("shuffled", "roc_auc")
        .collect()
    )
    baseline_auc = aucs.get(UNSHUFFLED)
    rows = [
        (
            feature,
            importance,
            importance > 0,
            (
                None
                if baseline_auc is None
                else baseline_auc - aucs.get(feature, baseline_auc)
            ),
        )
        for feature, importance in importances.items()
    ]
    return literal_table(
        test_df.sparkSession,
        rows,
        "feature string, importance double, used boolean, auc_drop double",
    )


def _get_matching_names(conditions: Mapping[str, Column]) -> Column:
    names = (
        when(condition, name).otherwise(UNSHUFFLED)
        for name, condition in conditions.items()
    )
    return array_remove(array(lit(UNSHUFFLED), *names), UNSHUFFLED)

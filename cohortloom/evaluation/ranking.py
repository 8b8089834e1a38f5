"""Exact ROC and precision-recall curves and derived metrics. Probabilities are never rounded or binned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from cohortloom.functions import rates
from cohortloom.operators.running import running_totals


def compute_curve_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct probability, with the probability as ``threshold``.

    ``positives`` and ``negatives`` count the rows with exactly that probability; ``tp``, ``fp``, ``fn`` and ``tn``
    are the confusion matrix when all rows at or above it are predicted positive.
    """
    counts_df = scored_df.groupBy(*keys, col("probability").alias("threshold")).agg(
        count_if(col("outcome") == 1).alias("positives"),
        count_if(col("outcome") == 0).alias("negatives"),
    )
    return running_totals(
        counts_df, keys, [desc("threshold")], ["positives", "negatives"]
    ).select(
        *counts_df.columns,
        col("running_positives").alias("tp"),
        col("running_negatives").alias("fp"),
        (col("total_positives") - col("running_positives")).alias("fn"),
        (col("total_negatives") - col("running_negatives")).alias("tn"),
    )


def count_concordant_pairs() -> Column:
    """Count positive-negative pairs where the positive scores higher, over curve points. Ties count as half."""
    return F.sum(col("positives") * (col("tn") + col("negatives") / 2))


def compute_roc_auc() -> Column:
    """Aggregate a group's curve points into ROC AUC, or null if either outcome class is absent."""
    return try_divide(
        count_concordant_pairs(), F.sum("positives").cast("double") * F.sum("negatives")
    )


def compute_roc_pr_curves(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the coordinates of the ROC and precision-recall curves."""
    tpr = rates.rate("sensitivity").alias("tpr")
    fpr = try_divide("fp", rates.total(["fp", "tn"])).alias("fpr")
    return points_df.select(
        *keys, "threshold", "tp", "fp", tpr, fpr, *rates.rates_or_null("precision")
    )


def summarise_scores(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group class counts, AUC metrics and the confusion matrix at the default cutoff in one pass."""
    return summarise_points(compute_curve_points(scored_df, keys), keys)


def summarise_points(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same metrics as ``summarise_scores`` from precomputed curve points."""
    positives = col("positives")
    negatives = col("negatives")
    precision = rates.rate("precision")
    is_predicted_positive = col("threshold") > rates.CUTOFF
    prev_predicted_positives = rates.total(["tp", "fp"]) - positives - negatives
    prev_precision = coalesce(
        try_divide(col("tp") - positives, prev_predicted_positives), lit(1.0)
    )

    def integrate_over_recall(height: Column) -> Column:
        return when(
            F.sum(negatives) > 0,
            try_divide(F.sum(positives * height), F.sum(positives)),
        )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return points_df.groupBy(*keys).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        compute_roc_auc().alias("roc_auc"),
        integrate_over_recall(precision).alias("average_precision"),
        integrate_over_recall((precision + prev_precision) / 2).alias("pr_auc"),
        sum_if(positives, is_predicted_positive).alias("tp"),
        sum_if(negatives, is_predicted_positive).alias("fp"),
        sum_if(positives, ~is_predicted_positive).alias("fn"),
        sum_if(negatives, ~is_predicted_positive).alias("tn"),
    )


def summarise_all(scored_df: DataFrame) -> DataFrame:
    """Return exactly one row with the overall confusion matrix, ROC AUC and average precision, even for empty input."""
    summary_df = summarise_scores(
        scored_df.withColumn("everyone", col("outcome").isNotNull()), ["everyone"]
    )
    cells = (
        coalesce(F.sum(cell), lit(0)).alias(cell) for cell in rates.CONFUSION_COLUMNS
    )
    return summary_df.agg(
        *cells,
        *(F.max(metric).alias(metric) for metric in ("roc_auc", "average_precision")),
    )


def find_best_cutoffs(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the highest threshold that maximises Youden's J for each group with both outcome classes."""
    positives = rates.total(["tp", "fn"])
    negatives = rates.total(["fp", "tn"])
    # J times the pair count is an integer, so decimals detect ties without rounding error or overflow.
    scaled_j = (
        col("tp").cast("decimal(19,0)") * negatives
        - col("fp").cast("decimal(19,0)") * positives
    )
    best = F.max(
        struct(scaled_j.alias("scaled_j"), "threshold", *rates.CONFUSION_COLUMNS)
    ).alias("best")
    best_df = (
        points_df.filter((positives > 0) & (negatives > 0))
        .groupBy(*keys)
        .agg(best)
        .select(*keys, "best.*")
    )
    youden_j = (col("tp") / positives - col("fp") / negatives).alias("youden_j")
    return best_df.select(
        *keys,
        "threshold",
        youden_j,
        *rates.rates_or_null("sensitivity", "specificity", "ppv"),
    )

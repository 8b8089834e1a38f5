"""Metrics derived from confusion matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from cohortloom.evaluation import MODEL
from cohortloom.functions import rates
from cohortloom.functions.logic import all_matching_labels, flag
from cohortloom.operators.histograms import range_histogram

# The (prediction, outcome) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
CLASS_RATES = ("precision", "recall", "f1")
SWEEP_STEPS = 100
CONFIDENCE_THRESHOLD = 0.97


def classify(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``error_class`` columns using the default cutoff."""
    prediction = rates.predicted(col("probability"))
    return scored_df.withColumns(
        {
            "predicted": prediction,
            "error_class": rates.error_class(prediction, col("outcome")),
        }
    )


def build_confusion_aggregates(prediction: Column) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregate expressions for a 0/1 prediction."""
    return [
        count_if((prediction == predicted) & (col("outcome") == actual)).alias(cell)
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    ]


def compute_confusion_matrix(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix of each group at the default cutoff."""
    return scored_df.groupBy(*keys).agg(
        *build_confusion_aggregates(rates.predicted(col("probability")))
    )


def compute_summary_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's row count, confusion matrix, accuracy, sensitivity, specificity and PPV."""
    metrics = rates.rates_or_zero("accuracy", "sensitivity", "specificity", "ppv")
    return compute_confusion_matrix(scored_df, keys).select(
        *keys, rates.total().alias("n"), *rates.CONFUSION_COLUMNS, *metrics
    )


def build_report_scopes(
    confidence_threshold: float = CONFIDENCE_THRESHOLD,
) -> dict[str, Column]:
    """Return the row filters for a full classification report: all rows and high-confidence positive predictions."""
    return {"all": lit(True), "confident": col("probability") > confidence_threshold}


def class_report(
    scored_df: DataFrame, keys: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Compute per-class precision, recall and F1 with macro and weighted averages, per group and scope."""
    group_keys = [*keys, "scope"]
    confusion_df = compute_confusion_matrix(
        scored_df.withColumn("scope", explode(all_matching_labels(scopes))), group_keys
    )
    # Class 0 uses the same formulas as class 1, with positive and negative swapped in the confusion matrix.
    class_matrices = [
        struct(
            lit(label).alias("label"),
            *(
                col(cell).alias(name)
                for cell, name in zip(cells, rates.CONFUSION_COLUMNS)
            ),
        )
        for label, cells in (
            ("0", rates.CONFUSION_COLUMNS[::-1]),
            ("1", rates.CONFUSION_COLUMNS),
        )
    ]
    class_metrics_df = confusion_df.select(
        *group_keys, inline(array(*class_matrices))
    ).select(
        *group_keys,
        "label",
        *rates.rates_or_zero(*CLASS_RATES, "accuracy"),
        rates.total(["tp", "fn"]).alias("support"),
    )
    # Each class contributes to its own report row and to both averages.
    exploded_df = class_metrics_df.withColumn(
        "label", explode(array("label", lit("macro"), lit("weighted")))
    )
    weight = when(col("label") == "weighted", col("support")).otherwise(1)
    means = (
        (F.sum(col(name) * weight) / F.sum(weight)).alias(name) for name in CLASS_RATES
    )
    totals = F.sum("support").alias("support"), F.max("accuracy").alias("accuracy")
    return exploded_df.groupBy(*group_keys, "label").agg(*means, *totals)


def threshold_sweep(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's accuracy, precision, recall and F1 at every whole-percent threshold.

    Rows are pre-aggregated by the highest threshold they reach, so only the counts are exploded across thresholds.
    """
    probability = col("probability")
    # Floating-point error can push the product across a step, so check the nearest step against its threshold.
    nearest_step = rint(probability * SWEEP_STEPS).cast("int")
    highest_step = (
        nearest_step - flag(probability < nearest_step / SWEEP_STEPS)
    ).alias("reached")
    step_counts_df = scored_df.groupBy(*keys, "outcome", highest_step).count()
    exploded_df = step_counts_df.withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(SWEEP_STEPS)))
    )
    prediction = flag(col("reached") >= col("threshold_pct"))
    cells = (
        F.sum(
            col("count") * flag((prediction == predicted) & (col("outcome") == actual))
        ).alias(cell)
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    )
    n_flagged = rates.total(["tp", "fp"]).alias("n_flagged")
    confusion_df = exploded_df.groupBy(*keys, "threshold_pct").agg(*cells)
    return confusion_df.select(
        *keys,
        "threshold_pct",
        n_flagged,
        *rates.rates_or_zero("accuracy", *CLASS_RATES),
    )


def side_by_side(scored_df: DataFrame, key: str, models: Sequence[str]) -> DataFrame:
    """Pivot model probabilities into ``p1``, ``p2``, ..., with one row per patient scored by every model."""
    probability_cols = (
        F.max(when(col(MODEL) == model, col("probability"))).alias(f"p{index}")
        for index, model in enumerate(models, start=1)
    )
    return (
        scored_df.filter(col(MODEL).isin(*models))
        .groupBy(key, "outcome")
        .agg(*probability_cols)
        .dropna()
    )


def evaluate_ensemble(probabilities_df: DataFrame, n_models: int) -> DataFrame:
    """Evaluate the mean and majority-vote ensembles of the probability columns ``p1`` to ``p<n_models>``."""
    probabilities = [col(f"p{index}") for index in range(1, n_models + 1)]
    methods = {
        "mean": rates.predict_by_mean(probabilities),
        "vote": rates.predict_by_vote(probabilities),
    }
    matrices = [
        struct(lit(name).alias("method"), *build_confusion_aggregates(prediction))
        for name, prediction in methods.items()
    ]
    confusion_df = probabilities_df.agg(array(*matrices).alias("matrices")).select(
        inline("matrices")
    )
    return confusion_df.select(
        "*", *rates.rates_or_zero("accuracy", "sensitivity", "specificity")
    )


def compute_confidence_histogram(
    scored_df: DataFrame, keys: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute a histogram of the predicted class's probability, per group and error class."""
    probability = col("probability")
    confidence = when(col("predicted") == 1, probability).otherwise(1 - probability)
    confidence_df = classify(scored_df).withColumn("confidence", confidence)
    return range_histogram(
        confidence_df, [*keys, "error_class"], "confidence", bins, "n_persons"
    )

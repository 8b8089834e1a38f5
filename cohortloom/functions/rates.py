"""Predictions and rates. Rates are computed from the confusion matrix columns ``tp``, ``fp``, ``fn`` and ``tn``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, try_divide, when

from cohortloom.functions.logic import flag, sum_of

CUTOFF = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CONFUSION_SCHEMA = ", ".join(f"{cell} long" for cell in CONFUSION_COLUMNS)

# The confusion matrix cells summed in each rate's (numerator, denominator).
RATES = {
    "accuracy": (("tp", "tn"), CONFUSION_COLUMNS),
    "selection_rate": (("tp", "fp"), CONFUSION_COLUMNS),
    "sensitivity": (("tp",), ("tp", "fn")),
    "recall": (("tp",), ("tp", "fn")),
    "specificity": (("tn",), ("tn", "fp")),
    "ppv": (("tp",), ("tp", "fp")),
    "precision": (("tp",), ("tp", "fp")),
    "f1": (("tp", "tp"), ("tp", "tp", "fp", "fn")),
}


def total(cells: Sequence[str] = CONFUSION_COLUMNS) -> Column:
    """Sum the given confusion matrix cells, or all four by default."""
    return sum_of(map(col, cells))


def rate(name: str) -> Column:
    """Compute the named rate, or null if its denominator is 0."""
    numerator, denominator = RATES[name]
    return try_divide(total(numerator), total(denominator))


def rates_or_null(*names: str) -> list[Column]:
    """Return a column for each named rate, with null where it is undefined."""
    return [rate(name).alias(name) for name in names]


def rates_or_zero(*names: str) -> list[Column]:
    """Return a column for each named rate, with 0 where it is undefined."""
    return [coalesce(rate(name), lit(0.0)).alias(name) for name in names]


def predicted(probability: Column) -> Column:
    """Return 1 if the probability is strictly above the cutoff, otherwise 0."""
    return flag(probability > CUTOFF)


def error_class(prediction: Column, outcome: Column) -> Column:
    """Label a prediction as TP, FP, FN or TN."""
    return concat(
        when(prediction == outcome, "T").otherwise("F"),
        when(prediction == 1, "P").otherwise("N"),
    )


def mean_probability(probabilities: Sequence[Column]) -> Column:
    """Average the probabilities of several models."""
    return sum_of(probabilities) / len(probabilities)


def predict_by_mean(probabilities: Sequence[Column]) -> Column:
    """Return 1 if the models' mean probability is at or above the cutoff, otherwise 0."""
    return flag(mean_probability(probabilities) >= CUTOFF)


def predict_by_vote(probabilities: Sequence[Column]) -> Column:
    """Return 1 if a majority of the models predict 1, otherwise 0 (including ties)."""
    return flag(sum_of(map(predicted, probabilities)) * 2 > len(probabilities))


def build_ensemble_columns(probabilities: Sequence[Column]) -> list[Column]:
    """Build the ``mean_probability``, ``mean_predicted`` and ``vote_predicted`` columns for an ensemble."""
    return [
        mean_probability(probabilities).alias("mean_probability"),
        predict_by_mean(probabilities).alias("mean_predicted"),
        predict_by_vote(probabilities).alias("vote_predicted"),
    ]

"""Jobs that evaluate externally supplied risk scores against the outcomes of the OMOP site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.connectors.omop import PERSON
from cohortloom.evaluation import MODEL, bootstrap, confusion, ranking
from cohortloom.sources.tables import Source, open_tables

TREE_MODELS = ("boosted_a", "boosted_b", "forest")


def confusion_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, sensitivity, specificity and PPV."""
    return confusion.compute_summary_metrics(
        _load_labelled_scores(spark, source), [MODEL]
    )


def class_report(
    spark: SparkSession,
    source: Source,
    confident_above: float = confusion.CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Report per-class and averaged precision, recall and F1, for all rows and for high-confidence positives."""
    return confusion.class_report(
        _load_labelled_scores(spark, source),
        [MODEL],
        confusion.build_report_scopes(confident_above),
    )


def ranking_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's exact ROC AUC, average precision and PR AUC."""
    summary = ranking.summarise_scores(_load_labelled_scores(spark, source), [MODEL])
    return summary.select(
        MODEL, "n_positive", "n_negative", "roc_auc", "average_precision", "pr_auc"
    )


def roc_pr_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute every point on each model's ROC and precision-recall curves."""
    return ranking.compute_roc_pr_curves(
        ranking.compute_curve_points(_load_labelled_scores(spark, source), [MODEL]),
        [MODEL],
    )


def best_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """Find the threshold that maximises Youden's J (TPR - FPR) for each model."""
    return ranking.find_best_cutoffs(
        ranking.compute_curve_points(_load_labelled_scores(spark, source), [MODEL]),
        [MODEL],
    )


def threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1 at thresholds 0%, 1%, ... 100%."""
    return confusion.threshold_sweep(_load_labelled_scores(spark, source), [MODEL])


def model_ensemble(
    spark: SparkSession, source: Source, models: Sequence[str] = TREE_MODELS
) -> DataFrame:
    """Evaluate mean-probability and majority-vote ensembles on the persons scored by all of the given models."""
    return confusion.evaluate_ensemble(
        confusion.side_by_side(_load_labelled_scores(spark, source), PERSON, models),
        len(models),
    )


def probability_histogram(
    spark: SparkSession, source: Source, bins: int = 20
) -> DataFrame:
    """Compute each model's confidence histogram for true and false positives and negatives."""
    return confusion.compute_confidence_histogram(
        _load_labelled_scores(spark, source), [MODEL], bins
    )


def bootstrap_intervals(
    spark: SparkSession, source: Source, draws: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute stratified bootstrap 95% confidence intervals for ROC AUC, sensitivity, specificity and PPV per model."""
    return bootstrap.compute_percentile_intervals(
        _load_labelled_scores(spark, source), draws, seed
    )


def bootstrap_mean_intervals(
    spark: SparkSession, source: Source, draws: int = 1000, seed: int = 42
) -> DataFrame:
    """Compare models at their best thresholds using bootstrap means, with a confidence interval for each mean."""
    return bootstrap.compute_mean_intervals(
        _load_labelled_scores(spark, source), draws, seed
    )


def _load_labelled_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Join risk scores to outcomes, keeping only persons with a known outcome."""
    scores, persons = open_tables(spark, source).require(["risk_score", "omop_person"])
    outcomes = persons.filter(col("outcome").isNotNull()).select(PERSON, "outcome")
    return scores.withColumnRenamed("patient_id", PERSON).join(outcomes, PERSON)

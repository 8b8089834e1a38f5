"""Model explainability jobs: coefficients, feature importance and per-patient attributions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit, map_from_arrays

from cohortloom.clinical import PATIENT
from cohortloom.concurrency import run_concurrently
from cohortloom.evaluation import confusion, errors
from cohortloom.learning import explanations, models, shapley
from cohortloom.learning.models import RiskModel
from cohortloom.learning.saved import FitResult, ModelFolder, SavedModel
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.shuffling import TEST, TRAIN
from cohortloom.plans.model_study import SELECTED_INPUTS, ModelStudy
from cohortloom.sources.scratch import materialize
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source

# Records with more features than this are flagged as ``rich_record``.
RICH_RECORD_FEATURES = 20
FEATURE_COLUMNS = ("feature", "feature_value", "contribution")


def logistic_coefficients(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Fit a class-balanced logistic model on all modelling patients, save it with its scaler and return odds ratios."""
    study = ModelStudy(spark, source, output, **settings)
    model = _fit_logistic_model(study)
    study.save(
        FitResult(model, study.selected_features, study.selected_features.limit(0))
    )
    return explanations.compute_odds_ratios(spark, model)


def logistic_attributions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    top: int = 20,
    **settings,
) -> DataFrame:
    """Store each feature's contribution to each patient's logistic risk score, and a report of the ``top`` features."""
    study = ModelStudy(spark, source, output, **settings)
    contributions_df = explanations.compute_linear_contributions(
        _fit_logistic_model(study), study.selected_features
    )
    ranked_df = explanations.rank_contributions(
        contributions_df, SELECTED_INPUTS.features
    )
    ranked_df = study.store.write("attributions/logistic", ranked_df)
    top_features_df = (
        explanations.summarise_contributions(ranked_df)
        .orderBy(desc("mean_abs_contribution"), "feature")
        .limit(top)
    )
    study.store.write("reports/logistic_top_features", top_features_df)
    return ranked_df


def feature_importance(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Report the boosted model's built-in feature importance and permutation importance (drop in test ROC AUC)."""
    study = ModelStudy(spark, source, output, **settings)
    fit_result = study.train(study.learner("boosted"))
    return explanations.build_importance_report(
        fit_result.model, fit_result.test, study.seed
    )


def tree_attributions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: ModelFolder | None = None,
    **settings,
) -> DataFrame:
    """Compute exact boosted-tree Shapley values for each test patient, with the full training set as background.

    Returns one row per patient and feature: the ``feature_value``, its ``contribution`` in log-odds, the
    ``odds_factor``, its rank within the patient and the feature's ``mean_abs_contribution`` over all test patients.
    ``base_value`` and a patient's contributions sum to the log-odds of their ``probability``. Stores both the
    per-patient attributions and the per-feature summary.

    Pass ``model`` to explain a saved boosted model trained on the selected features instead of fitting a new one.
    """
    study = ModelStudy(spark, source, output, **settings)
    saved_model = _get_boosted_model(study, model)
    attributions_df = _compute_tree_explanations(
        study,
        saved_model,
        saved_model.model.score(study.model_input(saved_model, TEST)),
        ["probability"],
    )
    output_cols = (
        PATIENT,
        "probability",
        "base_value",
        *FEATURE_COLUMNS,
        "odds_factor",
        "contribution_rank",
    )
    ranked_df = study.store.write(
        "attributions/boosted", attributions_df.select(*output_cols)
    )
    summary_df = study.store.write(
        "reports/boosted_features", explanations.summarise_contributions(ranked_df)
    )
    return join_lookup(ranked_df, summary_df, "feature").select(
        *ranked_df.columns, "mean_abs_contribution"
    )


def confident_error_attributions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: ModelFolder | None = None,
    unsure: Sequence[float] = errors.LOW_CONFIDENCE_RANGE,
    **settings,
) -> DataFrame:
    """Compute feature attributions for the boosted model's high-confidence errors and true positives on the test set.

    High confidence means a probability outside the ``unsure`` range. Each case includes its recorded feature count.
    Pass ``model`` to explain a saved boosted model trained on the selected features instead of fitting a new one.
    """
    study = ModelStudy(spark, source, output, **settings)
    saved_model, feature_counts_df = run_concurrently(
        spark, partial(_get_boosted_model, study, model), study.feature_counts
    )
    classified_df = confusion.classify(
        saved_model.model.score(study.model_input(saved_model, TEST))
    )
    confident_df = classified_df.filter(
        ~col("probability").between(*unsure) & (col("error_class") != "TN")
    )
    cases_df = confident_df.join(feature_counts_df, PATIENT, "left").withColumn(
        "rich_record", col(errors.FEATURE_COUNT_COLUMN) > RICH_RECORD_FEATURES
    )
    passthrough_cols = [
        "error_class",
        "probability",
        errors.FEATURE_COUNT_COLUMN,
        "rich_record",
    ]
    attributions_df = _compute_tree_explanations(
        study, saved_model, cases_df, passthrough_cols
    )
    output_cols = (
        PATIENT,
        *passthrough_cols,
        "base_value",
        *FEATURE_COLUMNS,
        "contribution_rank",
    )
    return study.store.write(
        "attributions/confident_cases", attributions_df.select(*output_cols)
    )


def _fit_logistic_model(study: ModelStudy) -> RiskModel:
    return models.fit(
        study.learner("logistic"), study.selected_features, SELECTED_INPUTS
    )


def _get_boosted_model(study: ModelStudy, folder: ModelFolder | None) -> SavedModel:
    saved_model = SavedModel(
        study.spark, folder or study.save(study.train(study.learner("boosted")))
    )
    if (
        saved_model.model.learner.kind != "boosted"
        or saved_model.model.inputs.assembled
    ):
        raise ValueError(
            f"{saved_model.folder} does not hold boosted trees on selected features"
        )
    return saved_model


def _compute_tree_explanations(
    study: ModelStudy,
    saved_model: SavedModel,
    patients_df: DataFrame,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return the patients' ranked Shapley values with ``base_value``, ``feature_value`` and ``passthrough_cols``."""
    patients_df = materialize(patients_df)
    feature_names = saved_model.model.inputs.features
    contributions_df = shapley.compute_tree_contributions(
        saved_model.model,
        saved_model.folder,
        study.model_input(saved_model, TRAIN),
        patients_df,
    )
    feature_values = map_from_arrays(
        lit(list(feature_names)),
        array(*(col(name).cast("double") for name in feature_names)),
    )
    joined_df = contributions_df.join(
        patients_df.select(PATIENT, *passthrough_cols, feature_values.alias("values")),
        PATIENT,
    )
    ranked_df = explanations.rank_contributions(joined_df, feature_names)
    return ranked_df.withColumn("feature_value", col("values")[col("feature")])

"""Jobs that evaluate the study's saved models on their stored test sets.

If ``models`` is given, as a list of model folders or a mapping of names to folders, training is skipped. Otherwise
each job first fits and saves its three default models.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortloom.clinical import PATIENT
from cohortloom.concurrency import map_concurrently, run_concurrently
from cohortloom.evaluation import MODEL, confusion, groups, ranking
from cohortloom.functions import rates
from cohortloom.learning.models import Learner
from cohortloom.learning.saved import ModelFolder, SavedModel
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.sets import stack_values, union_all
from cohortloom.operators.shuffling import TEST
from cohortloom.plans.model_study import ModelStudy
from cohortloom.sources.scratch import materialize
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source

Models = Sequence[ModelFolder] | Mapping[str, ModelFolder]

AUC_METRICS = ("roc_auc", "average_precision", "pr_auc")
# Hyperparameter overrides for the ensemble's second boosted model, so that the two misclassify different patients.
ALTERNATE_BOOSTING_PARAMS = {
    "maxDepth": 4,
    "stepSize": 0.05,
    "subsamplingRate": 0.8,
    "minInstancesPerNode": 100,
}


def model_evaluation_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    models: Models = (),
    **settings,
) -> DataFrame:
    """Return each model's test patients with their error class, ROC/PR curve point and the model's AUC metrics.

    Writes curves, AUC metrics, best thresholds, the threshold sweep, confusion counts, classification reports, subgroup
    metrics and fairness gaps to ``evaluation``, along with patient ids partitioned by model and error class.
    """
    study = ModelStudy(spark, source, output, **settings)
    models = models or _fit_and_save(
        study, {kind: study.learner(kind) for kind in ("boosted", "forest", "logistic")}
    )
    scored_df = study.store.write(
        "evaluation/scores",
        confusion.classify(_score_test_patients(study, _index_models_by_name(models))),
    )
    points_df = materialize(ranking.compute_curve_points(scored_df, [MODEL]))
    pending_reports = {
        "curves": ranking.compute_roc_pr_curves(points_df, [MODEL]),
        "areas": ranking.summarise_points(points_df, [MODEL]).select(
            MODEL, "n_positive", "n_negative", *AUC_METRICS
        ),
        "best_threshold": ranking.find_best_cutoffs(points_df, [MODEL]),
        "threshold_sweep": confusion.threshold_sweep(scored_df, [MODEL]),
        "confusion_metrics": confusion.compute_summary_metrics(scored_df, [MODEL]),
        "class_report": confusion.class_report(
            scored_df, [MODEL], confusion.build_report_scopes()
        ),
        "subgroup_metrics": groups.subgroup_metrics(scored_df, study.demographics),
        "fairness_gaps": groups.compute_fairness_gaps_by_attribute(
            scored_df, study.demographics
        ),
    }
    ids_df = scored_df.select(PATIENT, MODEL, "error_class")
    write_ids = partial(
        study.store.write,
        "evaluation/error_classes",
        ids_df,
        partition_by=ids_df.columns[1:],
    )
    reports, _ = run_concurrently(
        spark, partial(study.store.write_all, "evaluation", pending_reports), write_ids
    )

    curves_df = reports["curves"].withColumnRenamed("threshold", "probability")
    patient_points_df = join_lookup(scored_df, curves_df, [MODEL, "probability"])
    model_metrics_df = reports["areas"].join(
        reports["best_threshold"].select(MODEL, "threshold"), MODEL, "left"
    )
    return join_lookup(patient_points_df, model_metrics_df, MODEL).select(
        col(MODEL).alias("learner"),
        *(
            PATIENT,
            "outcome",
            "probability",
            "error_class",
            "tp",
            "fp",
            "tpr",
            "fpr",
            "precision",
        ),
        col("probability").eqNullSafe(col("threshold")).alias("is_best"),
        *AUC_METRICS,
    )


def saved_model_ensemble(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    models: Models = (),
    **settings,
) -> DataFrame:
    """Ensemble saved models by mean probability and by majority vote, for patients held out from every model.

    Writes summary metrics and classification reports for both methods to ``reports``.
    """
    study = ModelStudy(spark, source, output, **settings)
    base_learners = {
        "boosted_a": study.learner("boosted"),
        "boosted_b": study.learner("boosted").using(**ALTERNATE_BOOSTING_PARAMS),
        "forest": study.learner("forest"),
    }
    model_folders = _index_models_by_name(models or _fit_and_save(study, base_learners))
    probability_cols = [f"p_{name}" for name in model_folders]
    wide_df = confusion.side_by_side(
        _score_test_patients(study, model_folders), PATIENT, list(model_folders)
    )
    ensemble_df = wide_df.select(
        "*", *rates.build_ensemble_columns([col(name) for name in wide_df.columns[2:]])
    )
    renamed_df = ensemble_df.toDF(
        PATIENT,
        "outcome",
        *probability_cols,
        *ensemble_df.columns[2 + len(probability_cols) :],
    )
    scores_df = study.store.write("scores/saved_model_ensemble", renamed_df)

    # Evaluate predicted labels as probabilities of 0 or 1.
    stacked_predictions = stack_values(
        {method: col(f"{method}_predicted") for method in ("mean", "vote")},
        "method",
        "probability",
    )
    predictions_df = scores_df.select("outcome", stacked_predictions)
    reports = {
        "saved_model_ensemble": confusion.compute_summary_metrics(
            predictions_df, ["method"]
        ),
        "saved_model_ensemble_classes": confusion.class_report(
            predictions_df, ["method"], {"all": lit(True)}
        ),
    }
    study.store.write_all("reports", reports)
    return scores_df


def _fit_and_save(
    study: ModelStudy, learners: Mapping[str, Learner]
) -> dict[str, ModelFolder]:
    def fit_and_save_kind(kind: str) -> dict[str, ModelFolder]:
        names = [name for name, learner in learners.items() if learner.kind == kind]
        fit_results = study.train_learners([learners[name] for name in names])
        return {
            name: study.save(result, suffix=name.removeprefix(kind))
            for name, result in zip(names, fit_results)
        }

    model_folders = ChainMap(
        *study.side_by_side(
            fit_and_save_kind,
            dict.fromkeys(learner.kind for learner in learners.values()),
        )
    )
    return {name: model_folders[name] for name in learners}


def _index_models_by_name(models: Models) -> Mapping[str, ModelFolder]:
    folders_by_name = (
        models
        if isinstance(models, Mapping)
        else {PurePosixPath(str(folder)).name: folder for folder in models}
    )
    if len(folders_by_name) < len(models):
        raise ValueError(
            "several model folders have the same name; pass a mapping of names to folders"
        )
    return folders_by_name


def _score_test_patients(
    study: ModelStudy, model_folders: Mapping[str, ModelFolder]
) -> DataFrame:
    """Load each saved model and score its test patients. A model trained on a single class yields no rows."""

    def score_model(name: str) -> DataFrame:
        saved_model = SavedModel(study.spark, model_folders[name])
        scored_df = saved_model.model.score(
            study.model_input(saved_model, TEST)
        ).filter(lit(saved_model.model.pipeline is not None))
        return scored_df.select(
            lit(name).alias(MODEL), PATIENT, "outcome", "probability"
        )

    return union_all(map_concurrently(study.spark, score_model, model_folders))

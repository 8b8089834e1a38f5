"""Jobs that prepare the classifier's input and train models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when

from cohortloom.clinical import PATIENT, features
from cohortloom.clinical.domains import CLINICAL_DOMAINS
from cohortloom.clinical.population import TRAINING_FLAGS
from cohortloom.concurrency import run_concurrently
from cohortloom.evaluation import MODEL, errors
from cohortloom.functions.logic import flag
from cohortloom.learning import models
from cohortloom.learning.inputs import FeatureSet, compute_scaling_stats
from cohortloom.operators.shuffling import TRAIN
from cohortloom.plans.model_study import (
    SELECTED_INPUTS,
    DEFAULT_EXCLUSIONS,
    ModelStudy,
    held_out_rows,
    train_rows,
    write_scores,
)
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source


def selected_features(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Build the classifier's 25 selected features, excluding patients on diabetes drugs. Missing values are null."""
    return ModelStudy(spark, source, output, **settings).selected_features


def stratified_split(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Split the modelling patients into train and test sets, stratified by outcome. Later runs reload the split."""
    return ModelStudy(spark, source, output, staged=CLINICAL_DOMAINS, **settings).split


def completeness_by_split(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Compare record completeness between the train and test splits for each outcome."""
    split, completeness = ModelStudy(spark, source, output, **settings).gather(
        "split", "completeness"
    )
    return errors.summarise_record_quality(
        completeness.join(split.drop("outcome"), PATIENT), ["split", "outcome"]
    )


def split_gender_counts(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count train and test patients by gender and outcome, along with the train patients left after exclusions."""
    patients = ModelStudy(
        spark, source, output, staged=CLINICAL_DOMAINS, **settings
    ).roles
    gender_flags = (
        flag(col("gender") == code).alias(f"gender_cd_{code.lower()}")
        for code in ("W", "M")
    )
    is_train = col("split") == TRAIN
    return patients.groupBy(*gender_flags, "outcome").agg(
        count("*").alias("n_patients"),
        count_if(is_train).alias("n_train"),
        count_if(is_train & ~col("no_followup")).alias("n_fitted"),
        count_if(~is_train).alias("n_test"),
    )


def training_exclusions(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Flag patients with unreliable labels or records too sparse for training, and write each flagged set."""
    study = ModelStudy(spark, source, output, **settings)
    flags = study.training_flags
    study.store.write_all(
        "patient_sets",
        {name: flags.filter(name).select(PATIENT) for name in TRAINING_FLAGS},
    )
    return flags


def scaled_weighted_features(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Standardise the numeric features using train split statistics, and add class weights to the train rows."""
    df = ModelStudy(spark, source, output, **settings).training_table
    train_df = train_rows(df)
    scaling_stats = compute_scaling_stats(train_df, SELECTED_INPUTS.features)
    weight = when(
        col("split") == TRAIN,
        models.build_class_weight_column(models.outcome_counts(train_df)),
    )
    scaled_cols = (
        expr(stats.standardised(name)).alias(name)
        for name, stats in scaling_stats.items()
    )
    return df.select(PATIENT, "outcome", "split", weight.alias("weight"), *scaled_cols)


def boosted_training_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    exclude: Sequence[str] = DEFAULT_EXCLUSIONS,
    **settings,
) -> DataFrame:
    """Train boosted trees on the selected features, save the model, log the run and write all patients' scores.

    Patients with any of the training flags in ``exclude`` are excluded from training.
    """
    study = ModelStudy(spark, source, output, **settings)
    return _run_training(
        study, "boosted", study.training_table, SELECTED_INPUTS, exclude
    )


def forest_training_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    exclude: Sequence[str] = DEFAULT_EXCLUSIONS,
    **settings,
) -> DataFrame:
    """Train a random forest on the full model table, save the model, log the run and write all patients' scores."""
    study = ModelStudy(spark, source, output, **settings)
    inputs, table = study.vector_table(lambda: study.roles, without=[features.HEIGHT])
    return _run_training(study, "forest", table, inputs, exclude)


def _run_training(
    study: ModelStudy,
    kind: str,
    table: DataFrame,
    inputs: FeatureSet,
    exclude: Sequence[str],
) -> DataFrame:
    fit_result = study.train(study.learner(kind), inputs, table, exclude)

    def score_and_write() -> DataFrame:
        scores = write_scores(
            study.store, fit_result.model, table, [PATIENT, "outcome", "split"]
        )
        # Match the format of the risk_score input table so that the error analysis can read these scores.
        test_scores = held_out_rows(scores).select(
            col(PATIENT).alias("patient_id"), "probability"
        )
        study.store.write(
            f"test_scores/risk_score.parquet/{MODEL}={fit_result.model.name}",
            test_scores,
        )
        return scores

    log_run = partial(study.log_run, f"{kind}_training", fit_result)
    return run_concurrently(
        study.spark, score_and_write, partial(study.save, fit_result), log_run
    )[0]

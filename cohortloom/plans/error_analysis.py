"""Jobs that run error analysis on the cohort's risk scores.

By default they read the scores provided by the source. With ``scores="<output>/test_scores"`` they analyse the test
scores of the study's own training runs instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.clinical import PATIENT, domains
from cohortloom.concurrency import run_concurrently
from cohortloom.evaluation import MODEL, confusion, errors, groups
from cohortloom.plans.study import Study
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source

MAIN_MODEL = "boosted_a"


def error_classes(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Classify scored patients as TP, FP, TN or FN, and store their ids partitioned by model and error class."""
    study = Study(spark, source, output, **settings)
    classified_df = _classify_errors(study)
    partition_cols = [MODEL, "error_class"]
    study.store.write(
        "patient_sets/error_classes",
        classified_df.select(PATIENT, *partition_cols),
        partition_by=partition_cols,
    )
    return classified_df


def subgroup_metrics(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Evaluate each model by race, gender and age group."""
    study = Study(spark, source, output, **settings)
    return groups.subgroup_metrics(_classify_errors(study), study.demographics)


def fairness_gaps(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Measure each model's gaps in demographic parity and equalised odds across race and gender."""
    study = Study(spark, source, output, **settings)
    return groups.compute_fairness_gaps_by_attribute(
        _classify_errors(study), study.demographics
    )


def race_metrics_collapsed(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Evaluate each model by race, with the small residual groups collapsed into one category."""
    study = Study(spark, source, output, **settings)
    return groups.compute_collapsed_race_metrics(
        _classify_errors(study), study.tables["patient_dimension"]
    )


def performance_by_onset(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Evaluate each model by time to diabetes onset, including patients with onset after the prediction horizon."""
    return groups.compute_onset_slice_metrics(
        _classify_errors(
            Study(spark, source, output, **settings), ["first_outcome_date"]
        )
    )


def a1c_strata_report(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Evaluate each model on patients with normal, prediabetic and high HbA1c in the look-back window."""
    study = Study(spark, source, output, staged=(), **settings)
    return groups.compute_a1c_stratum_rates(
        _classify_errors(study), study.records(domains.A1C)
    )


def confident_cases(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """List each model's most confident predictions, correct or not, with the patient's feature count."""
    study = Study(spark, source, output, domains.CLINICAL_DOMAINS, **settings)
    return errors.confident_cases(_classify_errors(study), study.feature_counts())


def feature_count_histogram(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: str = MAIN_MODEL,
    **settings,
) -> DataFrame:
    """Compute a histogram of features per patient: overall, by outcome and for one model's misclassifications."""
    study = Study(spark, source, output, domains.CLINICAL_DOMAINS, **settings)
    patients_df = study.feature_counts().join(study.cohort, PATIENT)
    return errors.feature_count_histogram(
        errors.with_error_class(patients_df, _classify_errors(study), model)
    )


def low_feature_crosstab(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: str = MAIN_MODEL,
    **settings,
) -> DataFrame:
    """Count the patients with at most N features (N = 1 to 5) by outcome, gender and one model's error class."""
    study = Study(spark, source, output, domains.CLINICAL_DOMAINS, **settings)
    feature_counts_df, demographics_df = run_concurrently(
        spark, study.feature_counts, lambda: study.demographics
    )
    patients_df = feature_counts_df.join(study.cohort, PATIENT).join(
        demographics_df, PATIENT
    )
    return errors.low_feature_crosstab(
        errors.with_error_class(patients_df, _classify_errors(study), model)
    )


def sparse_patient_summary(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Summarise the patients with few features and no BMI, separately for those whose sex is also missing."""
    return errors.summarise_sparse_records(
        Study(spark, source, output, **settings).completeness
    )


def bmi_by_error_class(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Compare the BMI distributions of each model's four error classes on shared bins."""
    study = Study(spark, source, output, [domains.VITALS, domains.HEIGHT], **settings)
    return errors.compute_bmi_histogram(_classify_errors(study), study.body_measures)


def false_positive_code_probe(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Return the diabetes diagnoses of false positives, to distinguish model errors from label errors."""
    study = Study(spark, source, output, **settings)
    return errors.get_false_positive_diabetes_codes(
        _classify_errors(study), study.facts
    )


def _classify_errors(study: Study, cohort_columns: Sequence[str] = ()) -> DataFrame:
    """Return the scores of cohort patients with outcome, prediction and error class."""
    risk_scores_df = study.score_tables["risk_score"].withColumnRenamed(
        "patient_id", PATIENT
    )
    cohort_scores_df = risk_scores_df.join(study.cohort, PATIENT).select(
        MODEL, PATIENT, "outcome", "probability", *cohort_columns
    )
    return confusion.classify(cohort_scores_df)

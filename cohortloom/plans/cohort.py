"""Jobs that build and summarise the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.clinical import PATIENT, cohort, followup, population
from cohortloom.clinical.domains import CLINICAL_DOMAINS
from cohortloom.concurrency import run_concurrently
from cohortloom.operators.sets import union_all
from cohortloom.plans.study import Study
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source


def diabetes_cohort(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    catalog_table: str | None = None,
    **settings,
) -> DataFrame:
    """Label each index patient with the onset of type-2 diabetes, apply the exclusion criteria and store the cohort.

    A rerun overwrites the stored cohort, which downstream jobs with the same output folder read. If ``catalog_table``
    is set, the cohort is also saved under that name in the Spark catalog.
    """
    study = Study(spark, source, output, **settings)
    cohort_df = study.store.write(
        "cohort", cohort.filter_eligible_patients(study.screened_patients())
    )
    if catalog_table:
        cohort_df.write.saveAsTable(catalog_table, mode="overwrite")
    return cohort_df


def cohort_attrition(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count the patients excluded by each rule between the index visit and the model input."""
    study = Study(spark, source, output, CLINICAL_DOMAINS, **settings)
    screened_df = study.store.keep("screened_patients", study.screened_patients)
    study.store.keep("cohort", lambda: cohort.filter_eligible_patients(screened_df))
    retained_cells_df, drug_exclusions_df = run_concurrently(
        spark, study.kept_cells, lambda: study.drug_exclusions
    )
    records_df = union_all(
        extract_df.select(PATIENT) for extract_df in study.clinical_extracts().values()
    )
    exclusion_sets = {
        f"drug_{flag}": drug_exclusions_df.filter(flag)
        for flag in study.settings.drug_exclusion_flags
    }
    return population.compute_attrition(
        screened_df,
        {"no_data": records_df, "no_kept_feature": retained_cells_df},
        exclusion_sets,
    )


def demographic_shares(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Compute the cohort's distribution by gender and race, with the number of positives in each group."""
    study = Study(spark, source, output, **settings)
    return population.compute_demographic_distribution(
        study.cohort, study.tables["patient_dimension"], ["gender_cd", "race_cd"]
    )


def onset_by_year(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count the cohort's onsets per calendar year, within and beyond the prediction horizon."""
    return population.count_onsets_by_year(
        Study(spark, source, output, **settings).cohort
    )


def domain_presence_strata(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Assign each patient a stratum based on their age band and whether they have diagnoses, medications and labs."""
    study = Study(spark, source, output, CLINICAL_DOMAINS, **settings)
    return population.assign_presence_strata(study.cohort, study.clinical_extracts())


def followup_encounters(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count and store each patient's encounters after the index visit, in total and in each of five years."""
    return Study(spark, source, output, **settings).followup


def encounter_count_histogram(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Compute a histogram of follow-up encounter counts for outcome-free patients, with coarse and fine bins."""
    return followup.compute_encounter_histogram(
        Study(spark, source, output, **settings).followup
    )


def retention_buckets(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count outcome-free patients by their last follow-up year with an encounter, or 0 if there is none."""
    return followup.count_patients_by_last_year(
        Study(spark, source, output, **settings).retention
    )


def early_dropout_ages(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Compute an age histogram of outcome-free patients last seen in year 1 or 2; store the ids of those over 50."""
    study = Study(spark, source, output, **settings)
    older_dropouts_df = followup.find_older_dropouts(study.retention).select(
        PATIENT, "last_year"
    )
    study.store.write(
        "patient_sets/older_dropouts", older_dropouts_df, partition_by=["last_year"]
    )
    return followup.compute_dropout_age_histogram(study.retention)

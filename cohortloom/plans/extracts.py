"""Jobs that extract the cohort's records from the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from cohortloom.clinical import PATIENT, domains, labs, social
from cohortloom.concurrency import map_concurrently
from cohortloom.operators.sets import keys_in_any, union_all, fill_missing_counts
from cohortloom.plans.study import Study
from cohortloom.sources.literals import literal_table
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source


def cohort_extract_run(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Export the cohort's records to one folder per domain, and return the row and patient counts of each.

    Rerunning an interrupted job reuses completed extracts and rewrites the rest.
    """
    study = Study(spark, source, output, domains.ALL_DOMAINS, detailed=True, **settings)
    passthrough_domains = (
        domains.VITALS,
        domains.HEIGHT,
        domains.TOBACCO,
        domains.SCREENING,
    )
    extract_builders = {
        "cohort": lambda: study.cohort,
        "demographics": lambda: study.tables["patient_dimension"].join(
            study.cohort, PATIENT, "left_semi"
        ),
        "community": lambda: social.join_community_indicators(
            study.cohort, study.tables["zcta_cvs"]
        ),
        "diagnoses": study.diagnoses,
        "medications": study.prescriptions,
        "labs": study.lab_results,
        "any_data": lambda: keys_in_any(study.clinical_extracts().values(), PATIENT),
        **{
            domain.name: partial(study.records, domain)
            for domain in passthrough_domains
        },
    }

    def write_extract(name: str) -> DataFrame:
        return study.store.keep(f"extracts/{name}", extract_builders[name]).select(
            lit(name).alias("extract_name"), PATIENT
        )

    grouped_extracts = union_all(
        map_concurrently(spark, write_extract, extract_builders)
    ).groupBy("extract_name")
    counts_df = grouped_extracts.agg(
        count("*").alias("n_rows"), count_distinct(PATIENT).alias("n_patients")
    )
    return fill_missing_counts(
        counts_df,
        literal_table(
            spark, [(name,) for name in extract_builders], "extract_name string"
        ),
    )


def extract_diagnoses(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Return the cohort's diagnoses in the look-back window, excluding diabetes diagnoses."""
    return Study(spark, source, output, staged=(), **settings).diagnoses()


def extract_medications(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Return the cohort's prescriptions (name, dose and quantity) in the look-back window and at the index visit."""
    return Study(spark, source, output, staged=(), **settings).prescriptions()


def extract_labs(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Return the cohort's numeric lab results in the look-back window, excluding HbA1c."""
    return Study(spark, source, output, staged=(), **settings).lab_results()


def lab_latest(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Store each patient's latest result per lab in the look-back window."""
    study = Study(spark, source, output, staged=(), **settings)
    return study.store.keep(
        "extracts/lab_latest", lambda: labs.latest_results(study.lab_results())
    )


def lab_means(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Store each patient's mean result per lab in the look-back window."""
    study = Study(spark, source, output, staged=(), **settings)
    return study.store.keep(
        "extracts/lab_means", lambda: labs.means(study.lab_results())
    )


def lab_latest_oldest_mean(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Store each patient's latest, oldest and mean result per lab in the look-back window."""
    study = Study(spark, source, output, staged=(), **settings)
    return study.store.keep(
        "extracts/lab_courses", lambda: labs.summarise_lab_history(study.lab_results())
    )

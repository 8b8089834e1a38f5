"""Incremental jobs that update stored tables. Rerunning with the same output folder resumes from the previous run.

Only new facts are supported between runs. New index visits, patient rows or settings require a new output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.clinical.cohort import diff_cohorts
from cohortloom.functions.dates import clock_time
from cohortloom.plans.study import COHORT_TABLES
from cohortloom.settings import StudySettings
from cohortloom.sources.store import Output, Store
from cohortloom.sources.tables import FolderTables, Source, open_tables
from cohortloom.streaming.cohort import LoadedCohort, StreamedCohort
from cohortloom.streaming.labs import update_latest_labs
from cohortloom.streaming.vitals import update_vital_checks

FILES_PER_BATCH = 10_000


def stream_cohort_labels(
    spark: SparkSession,
    source: str | os.PathLike,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    **settings,
) -> DataFrame:
    """Upsert and delete patients in the stored cohort based on new fact files."""
    tables = FolderTables(spark, source)
    folder = Store(spark, output).folder / "streamed_cohort"
    index_visits, patients = tables.require(["index_visit", "patient_dimension"])
    cohort = StreamedCohort(folder, index_visits, patients, StudySettings(**settings))
    cohort.follow(tables.stream("observation_fact", files_per_batch))
    return cohort.table.read()


def stream_latest_labs(
    spark: SparkSession,
    source: str | os.PathLike,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the latest result and the result count per patient and lab from new fact files."""
    facts = FolderTables(spark, source).stream("observation_fact", files_per_batch)
    return update_latest_labs(
        facts, Store(spark, output).folder / "streamed_labs"
    ).read()


def stream_vital_checks(
    spark: SparkSession,
    source: str | os.PathLike,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate incoming vital signs against plausible ranges, quarantine invalid readings and update monthly counts."""
    facts = FolderTables(spark, source).stream("observation_fact", files_per_batch)
    return update_vital_checks(
        facts, Store(spark, output).folder / "streamed_vitals"
    ).read()


def cohort_refresh_merge(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    loaded_since: str = "2020-01-01",
    **settings,
) -> DataFrame:
    """Merge facts imported on or after ``loaded_since`` into the stored cohort and return the changes.

    Facts with a null import date are merged too. If no cohort is stored yet, it is first initialised from the facts
    imported before ``loaded_since``.
    """
    facts, index_visits, patients = open_tables(spark, source).require(COHORT_TABLES)
    folder = Store(spark, output).folder / "refreshed_cohort"
    cohort = LoadedCohort(folder, index_visits, patients, StudySettings(**settings))
    import_date = col("import_date")
    cohort.create(facts.filter(import_date < clock_time(loaded_since)))
    previous_cohort = cohort.table.read()
    cohort.add_load(
        facts.filter((import_date >= clock_time(loaded_since)) | import_date.isNull())
    )
    return diff_cohorts(previous_cohort, cohort.table.read())

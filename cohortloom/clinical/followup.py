"""Follow-up duration and encounter frequency after the index visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
)

from cohortloom.clinical import PATIENT
from cohortloom.functions.dates import add_years, clock_time
from cohortloom.functions.logic import first_matching_label
from cohortloom.operators.histograms import fixed_width_histogram
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.sets import fill_missing_counts
from cohortloom.operators.sizing import fits_broadcast
from cohortloom.sources.literals import literal_table
from cohortloom.sources.scratch import materialize

FOLLOWUP_YEARS = range(1, 6)
# Outcome-free patients last seen in these years may have been diagnosed elsewhere, especially above this age.
DROPOUT_YEARS = (1, 2)
DROPOUT_AGE = 50


def activity(facts: DataFrame) -> DataFrame:
    """Return the fact count and latest fact timestamp per patient."""
    return facts.groupBy(PATIENT).agg(
        count("*").alias("n_facts"), F.max("start_date").alias("last_seen")
    )


def find_patients_without_followup(
    cohort: DataFrame, patient_activity: DataFrame
) -> DataFrame:
    """Return the outcome-free patients with no facts after their index visit."""
    patients = cohort.filter(col("outcome") == 0).join(
        patient_activity, PATIENT, "left"
    )
    return patients.filter(
        col("last_seen").isNull() | (col("last_seen") <= col("index_start_date"))
    )


def encounter_counts(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count each cohort patient's distinct encounters after the index visit, in total and per follow-up year."""
    visits = cohort.select(PATIENT, "index_start_date")
    contacts = _filter_after_earliest_index(facts, visits).select(
        PATIENT, "encounter_num", "start_date"
    )
    if not fits_broadcast(visits):
        # Facts in an encounter usually share a timestamp, so deduplicating greatly reduces the shuffle join input.
        contacts = materialize(contacts.distinct())
    year_flags = (
        bool_or(col("year") == year).alias(f"year_{year}") for year in FOLLOWUP_YEARS
    )
    encounters = (
        _get_followup_contacts(join_lookup(contacts, visits, PATIENT))
        .groupBy(PATIENT, "encounter_num")
        .agg(*year_flags)
    )
    yearly_counts = (
        count_if(f"year_{year}").alias(f"year_{year}") for year in FOLLOWUP_YEARS
    )
    counts = encounters.groupBy(PATIENT).agg(
        count("*").alias("encounter_count"), *yearly_counts
    )
    return cohort.select(PATIENT, "outcome").join(counts, PATIENT, "left").fillna(0)


def retention(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return each outcome-free patient's last follow-up year with a fact as ``last_year``, or 0 if there is none.

    A follow-up year spans the end of one calendar year and the start of the next, so if it contains any facts, one
    of them is the first or last of a calendar year. Facts are pre-aggregated to those before joining to the cohort.
    """
    patients = cohort.filter(col("outcome") == 0)
    first_and_last = array(F.min("start_date"), F.max("start_date")).alias("times")
    yearly_bounds = (
        _filter_after_earliest_index(facts, patients)
        .groupBy(PATIENT, F.year("start_date"))
        .agg(first_and_last)
    )
    contacts = yearly_bounds.join(patients, PATIENT).withColumn(
        "start_date", explode("times")
    )
    last_years = (
        _get_followup_contacts(contacts)
        .groupBy(PATIENT)
        .agg(F.max("year").alias("last_year"))
    )
    return (
        patients.select(PATIENT, "age_at_encounter_date")
        .join(last_years, PATIENT, "left")
        .fillna(0, "last_year")
    )


def count_patients_by_last_year(retention_df: DataFrame) -> DataFrame:
    """Count patients by ``last_year``."""
    years = literal_table(
        retention_df.sparkSession,
        [(year,) for year in (0, *FOLLOWUP_YEARS)],
        "last_year int",
    )
    return fill_missing_counts(
        retention_df.groupBy("last_year").agg(count("*").alias("n_patients")), years
    )


def find_older_dropouts(retention_df: DataFrame) -> DataFrame:
    """Return early dropouts older than ``DROPOUT_AGE``, for whom an unobserved onset is likely."""
    return retention_df.filter(
        col("last_year").isin(*DROPOUT_YEARS)
        & (col("age_at_encounter_date") > DROPOUT_AGE)
    )


def compute_dropout_age_histogram(
    retention_df: DataFrame, bin_width: int = 4
) -> DataFrame:
    """Compute an age histogram of early dropouts for each ``last_year``."""
    age = col("age_at_encounter_date")
    dropouts = retention_df.filter(col("last_year").isin(*DROPOUT_YEARS))
    bins = fixed_width_histogram(
        dropouts,
        age,
        bin_width,
        ["last_year"],
        counts={f"n_over_{DROPOUT_AGE}": age > DROPOUT_AGE},
    )
    return bins.withColumn("bin_start", col("bin_start").cast("int"))


def compute_encounter_histogram(
    counts: DataFrame, bin_widths: Sequence[int] = (100, 4)
) -> DataFrame:
    """Compute one encounter count histogram per bin width for outcome-free patients with follow-up encounters."""
    returning_patients = counts.filter(
        (col("outcome") == 0) & (col("encounter_count") > 0)
    )
    exploded = returning_patients.select(
        "encounter_count", explode(lit(list(bin_widths))).alias("bin_width")
    )
    return fixed_width_histogram(
        exploded, col("encounter_count"), col("bin_width"), ["bin_width"]
    )


def _filter_after_earliest_index(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Keep facts after the earliest index visit. The bound is a literal to allow predicate pushdown."""
    (min_index_date,) = patients.agg(F.min("index_start_date").cast("string")).first()
    return facts.filter(col("start_date") > clock_time(min_index_date))


def _get_followup_contacts(contacts: DataFrame) -> DataFrame:
    """Keep contacts after the index visit and add their follow-up ``year`` (0 if past the follow-up period)."""
    time = col("start_date")
    index_date = col("index_start_date")
    year = coalesce(
        first_matching_label(
            {year: time <= add_years(index_date, year) for year in FOLLOWUP_YEARS}
        ),
        lit(0),
    )
    return contacts.filter(time > index_date).withColumn("year", year)

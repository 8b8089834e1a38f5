"""Demographics and social determinants of health: screening answers and community indicators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, lit, nullif, try_divide, when

from cohortloom.clinical import PATIENT
from cohortloom.functions.demographics import (
    UNINFORMATIVE_CODES,
    age_band,
    age_group,
    label_to_code,
)
from cohortloom.functions.logic import sum_of
from cohortloom.operators.joins import join_lookup

UNANSWERED_CODE = 9

# Community indicator names as stored in the warehouse, and their reporting period.
INDICATORS = (
    "ACS_GINI",
    "ACS_MedHHIncome",
    "ACS_pctCollGrad",
    "ACS_pctPoverty100",
    "ACS_Unemployment",
)
INDICATOR_PERIOD = "2016-2020"
COMMUNITY_COLUMNS = tuple(indicator.lower() for indicator in INDICATORS)

# The same indicators from raw census variables: used directly, or as a percentage (numerators, denominator).
CENSUS_PERIOD = "2013-2017"
CENSUS_VALUES = {"acs_gini": "B19083_001E", "acs_medhhincome": "B19013_001E"}
CENSUS_PERCENTAGES = {
    "acs_pctcollgrad": (
        ("B15003_022E", "B15003_023E", "B15003_024E", "B15003_025E"),
        "B01003_001E",
    ),
    "acs_pctpoverty100": (("C17002_002E", "C17002_003E"), "B01003_001E"),
    "acs_unemployment": (("B23025_005E",), "B23025_001E"),
}


def clean_demographics(patients: DataFrame) -> DataFrame:
    """Clean the raw demographic codes and derive the age band and age group from the age at index."""
    code_exprs = [
        label_to_code(attribute).alias(attribute) for attribute in UNINFORMATIVE_CODES
    ]
    cleaned = patients.select(
        PATIENT, *code_exprs, age_group(col("age_at_encounter_date")).alias("age_group")
    )
    return cleaned.select(
        PATIENT,
        *UNINFORMATIVE_CODES,
        age_band(col("age_group")).alias("age_band"),
        "age_group",
    )


def get_max_answers(screenings: DataFrame) -> DataFrame:
    """Return the maximum ``answer`` per patient and question, or null if it is missing or ``UNANSWERED_CODE``."""
    max_answer = nullif(F.max("quantity_num"), lit(float(UNANSWERED_CODE)))
    return screenings.groupBy(PATIENT, "concept_cd").agg(max_answer.alias("answer"))


def join_community_indicators(patients: DataFrame, areas: DataFrame) -> DataFrame:
    """One (patient, indicator, fact) row for every indicator row of the patient's ZIP area."""
    return join_lookup(patients, _select_indicator_rows(areas), "zip_cd").select(
        PATIENT, "indicator", "fact"
    )


def pivot_indicator_means(df: DataFrame, key: str) -> DataFrame:
    """Pivot to one column per indicator, averaging multiple values for the same ``key``."""
    return df.groupBy(key).agg(
        *(
            _average_indicator(indicator).alias(indicator.lower())
            for indicator in INDICATORS
        )
    )


def community_indicators(patients: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate indicators once per area and join them to patients with a matching ``zip_cd``."""
    per_area = pivot_indicator_means(_select_indicator_rows(areas), "zip_cd")
    return join_lookup(patients, per_area, "zip_cd").select(PATIENT, *COMMUNITY_COLUMNS)


def derive_census_indicators(areas: DataFrame) -> DataFrame:
    """Derive indicators per ``zip5`` from raw census variables. Percentages are rounded to two decimal places."""

    def compute_percentage(numerators: Iterable[str], denominator: str) -> Column:
        # Divide last so that ties stay exact and half-even rounding applies to them.
        return bround(
            try_divide(
                sum_of(map(_average_indicator, numerators)) * 100,
                _average_indicator(denominator),
            ),
            2,
        )

    return (
        areas.filter(col("period") == CENSUS_PERIOD)
        .groupBy(col("zcta").alias("zip5"))
        .agg(
            *(
                _average_indicator(variable).alias(name)
                for name, variable in CENSUS_VALUES.items()
            ),
            *(
                compute_percentage(*operands).alias(name)
                for name, operands in CENSUS_PERCENTAGES.items()
            ),
        )
    )


def _select_indicator_rows(areas: DataFrame) -> DataFrame:
    filtered = areas.filter(
        (col("period") == INDICATOR_PERIOD) & col("indicator").isin(*INDICATORS)
    )
    return filtered.select(col("zcta").alias("zip_cd"), "indicator", "fact")


def _average_indicator(indicator: str) -> Column:
    return avg(when(col("indicator") == indicator, col("fact")))

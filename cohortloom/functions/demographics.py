"""Age groups and demographic codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from cohortloom.functions.codes import bare_code
from cohortloom.functions.logic import recode, recode_strictly, sum_of

UNKNOWN = "UNK"

# Age bands in ascending order, and the inclusive upper bound of each band except the last.
AGE_BANDS = ("18-34", "35-44", "45-54", "55-64", "65-74", "75_older")
AGE_LIMITS = (34, 44, 54, 64, 74)

# Warehouse codes that are uninformative or too rare to model, by attribute.
UNINFORMATIVE_CODES = {
    "sex_cd": ("NI", "OT", "UN"),
    "race_cd": ("06", "07", "NI", "OT", "UN"),
    "hispanic_cd": ("NI", "R", "UN"),
    "gender_cd": ("NI", "OT", "UN"),
}

# Labels for the warehouse race codes.
RACE_LABELS = {
    "01": "American Indian or Alaska Native",
    "02": "Asian",
    "03": "Black or African American",
    "04": "Native Hawaiian or Other Pacific Islander",
    "05": "White",
    "06": "Multiple race",
    "07": "Refuse to answer",
    "NI": "No information",
    "OT": "Other",
    "UN": "Unknown/missing",
}

# Mapping from OMOP export labels to model codes, by attribute.
LABEL_CODES = {
    "sex_cd": {"F": "F", "M": "M"},
    "race_cd": {
        label: code
        for code, label in RACE_LABELS.items()
        if code not in UNINFORMATIVE_CODES["race_cd"]
    },
    "hispanic_cd": {"Hispanic or Latino": "Y", "Not Hispanic or Latino": "N"},
}


def age_group(age: Column) -> Column:
    """Return the zero-based index of the age band. Minors fall in the first band."""
    return sum_of((age > limit).cast("int") for limit in AGE_LIMITS)


def age_band(group: Column) -> Column:
    """Return the label for an age group index."""
    return recode_strictly(group, dict(enumerate(AGE_BANDS)))


def label_to_code(attribute: str) -> Column:
    """Strip the prefix from a demographic column and map uninformative codes to ``UNKNOWN``."""
    code = bare_code(col(attribute))
    return when(code.isin(*UNINFORMATIVE_CODES[attribute]), UNKNOWN).otherwise(code)


def code_for_label(attribute: str) -> Column:
    """Map the labels in a demographic column to model codes, defaulting to ``UNKNOWN``."""
    return recode(col(attribute), LABEL_CODES[attribute], UNKNOWN)


def fill_null_with_unknown(value: Column) -> Column:
    """Cast the value to a string group label, replacing nulls with ``UNKNOWN``."""
    return coalesce(value.cast("string"), lit(UNKNOWN))

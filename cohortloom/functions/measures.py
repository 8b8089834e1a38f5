"""Body measurements and their plausible ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from cohortloom.functions.logic import any_of, first_matching_label

POUNDS_PER_KG = 2.20462
# Converts pounds per square inch to kilograms per square metre.
BMI_FACTOR = 703

# Warehouse code prefix for each vital sign.
VITAL_PREFIXES = {
    "weight": "VIT|WT",
    "height": "VIT|HT",
    "diastolic": "VIT|DIASTOLIC",
    "systolic": "VIT|SYSTOLIC",
}

# Plausible ranges (exclusive bounds) in pounds, inches, mmHg and kg/m2.
PLAUSIBLE_RANGES = {
    "weight": (65, 600),
    "height": (36, 96),
    "diastolic": (40, 160),
    "systolic": (60, 190),
    "bmi": (15, 60),
}


def code_to_vital(code: Column) -> Column:
    """Map a warehouse code to its vital sign name, or null if it is not a vital sign code."""
    return first_matching_label(
        {vital: code.startswith(prefix) for vital, prefix in VITAL_PREFIXES.items()}
    )


def is_in_plausible_range(value: Column, measure: str) -> Column:
    """Check whether the value is within the plausible range for the given measure."""
    low, high = PLAUSIBLE_RANGES[measure]
    return (value > low) & (value < high)


def is_plausible(vital: Column, value: Column) -> Column:
    """Check whether the value is plausible for the vital sign named in the same row."""
    return any_of(
        (vital == name) & is_in_plausible_range(value, name) for name in VITAL_PREFIXES
    )


def kg_to_pounds(kilograms: Column) -> Column:
    """Convert kilograms to pounds, the unit the model uses."""
    return kilograms * POUNDS_PER_KG


def bmi(weight: Column, height: Column) -> Column:
    """Compute body mass index from weight in pounds and height in inches."""
    return try_divide(weight, height * height) * BMI_FACTOR

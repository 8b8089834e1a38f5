"""Parsing and normalisation of clinical and postal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    when,
)

from cohortloom.functions.text import trimmed

LOINC_PREFIX = "LOINC:"


def vocabulary(code: Column) -> Column:
    """``ICD10CM:I10.1`` gives ``ICD10CM``."""
    return substring_index(code, ":", 1)


def bare_code(code: Column) -> Column:
    """``ICD10CM:I10.1`` gives ``I10.1``."""
    return substring_index(code, ":", -1)


def code_stem(code: Column) -> Column:
    """``ICD10CM:I10.1`` gives ``ICD10CM:I10``."""
    return substring_index(code, ".", 1)


def rxcui(code: Column) -> Column:
    """Return the drug code without its prefix or surrounding whitespace."""
    return trimmed(bare_code(code))


def prefixed_loinc(code: Column) -> Column:
    """Add the LOINC prefix if the site omitted it."""
    return when(code.startswith(LOINC_PREFIX), code).otherwise(
        concat(lit(LOINC_PREFIX), code)
    )


def canonical_phecode(text: Column) -> Column:
    """Normalise a phecode to its shortest ``digits.digits`` form (``041`` becomes ``41.0``); null if non-numeric.

    The code is processed as a string, so it is never rounded, regardless of length.
    """
    # The appended ".0" supplies the fractional part for integers; otherwise the regex discards it.
    normalised = regexp_extract(
        concat(text, lit(".0")), r"\A0*([0-9]+\.[0-9]+?)0*(?:\.0)?\z", 1
    )
    return nullif(normalised, lit(""))


def joined_ingredients(names: Column) -> Column:
    """Join a drug's non-null ingredient names with underscores, preserving order; null if there are none."""
    non_null_names = array_compact(names)
    return when(size(non_null_names) > 0, array_join(non_null_names, "_"))


def ingredient_from_name(name: Column) -> Column:
    """Trim a drug name and replace slash separators with underscores: ``a / b`` becomes ``a_b``."""
    combination = regexp_replace(trimmed(name), r"[ \t\r\n]*/[ \t\r\n]*", "_")
    return when(name.contains("/"), combination).otherwise(trimmed(name))


def zip5(zipcode: Column) -> Column:
    """Return the five-digit ZIP code, dropping any extension and restoring a lost leading zero; null if invalid."""
    base_zip = substring_index(zipcode, "-", 1)
    return when(base_zip.rlike(r"\A[0-9]{4,5}\z"), lpad(base_zip, 5, "0"))

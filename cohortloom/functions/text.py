"""String matching and cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit

from cohortloom.functions.logic import any_of

NONE_LABEL = "(none)"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the prefixes, in a form that supports predicate pushdown."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def fill_null_with_label(text: Column) -> Column:
    """Replace nulls with a placeholder label, for use as a key in reports."""
    return coalesce(text, lit(NONE_LABEL))

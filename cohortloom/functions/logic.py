"""Conditional expressions and value mappings."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    raise_error,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def sum_of(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise from left to right; null if any value is null."""
    return reduce(operator.add, columns)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def first_matching_label(conditions: Mapping[object, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, lit(label)) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[object, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    return array_compact(
        array(*(when(condition, lit(label)) for label, condition in conditions.items()))
    )


def recode(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Replace values using a small mapping; unmapped values and nulls become ``default``."""
    return coalesce(
        *(when(value == old, lit(new)) for old, new in mapping.items()), lit(default)
    )


def recode_strictly(value: Column, mapping: Mapping) -> Column:
    """Like :func:`recode`, but an unmapped value fails the job. Nulls are preserved."""
    unmapped_error = raise_error(
        concat(lit("no mapping for value "), value.cast("string"))
    )
    return when(value.isin(*mapping), recode(value, mapping)).when(
        value.isNotNull(), unmapped_error
    )

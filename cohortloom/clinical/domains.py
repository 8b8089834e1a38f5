"""The clinical domains of the fact table: which codes belong to each, and from which period around the index visit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by

from cohortloom.clinical import PATIENT
from cohortloom.clinical.cohort import A1C_CODES, ICD9_DIABETES, TYPE2_PREFIXES
from cohortloom.functions.dates import add_years, clock_time
from cohortloom.functions.logic import any_of, flag, sum_of
from cohortloom.functions.text import starts_with_any
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.sizing import HotKeySource, find_hot_keys, is_small

EVENT_COLUMNS = (PATIENT, "encounter_num", "start_date", "concept_cd")
RESULT_COLUMNS = ("nval_num", "units_cd")
DOSE_COLUMNS = ("rx_dose_ordered", "rx_dose_ordered_unit", "rx_quantity")
# Extracts show these columns, but features do not need them.
DETAIL_COLUMNS = ("encounter_num", "start_date", *DOSE_COLUMNS)
DOMAIN_BITMASK_COLUMN = "domain_bits"
# Up to this many codes are named in the filter on the facts; longer lists are joined.
MAX_NAMED_CODES = 1_000


class Period(Enum):
    """A stretch of time relative to the index visit."""

    LOOKBACK = auto()
    LOOKBACK_AND_INDEX = auto()
    BEFORE_INDEX = auto()
    ANY_TIME = auto()

    def holds(self, time: Column, start: Column, index: Column) -> Column:
        """Whether ``time`` lies in the period, for a look-back that runs from ``start`` to ``index``."""
        match self:
            case Period.LOOKBACK:
                return (time >= start) & (time < index)
            case Period.LOOKBACK_AND_INDEX:
                return (time >= start) & (time <= index)
            case Period.BEFORE_INDEX:
                return time < index
            case Period.ANY_TIME:
                return lit(True)


@dataclass(frozen=True)
class Domain:
    """A kind of fact, chosen by the ``prefixes`` of its codes or by their ``path`` in the concept hierarchy.

    ``only_codes`` narrows that choice, unless it is None.
    """

    name: str
    prefixes: tuple[str, ...] = ()
    path: str | None = None
    without_prefixes: tuple[str, ...] = ()
    without_codes: tuple[str, ...] = ()
    needs_value: bool = False
    period: Period = Period.LOOKBACK
    columns: tuple[str, ...] = ()
    only_codes: tuple[str, ...] | None = None

    @property
    def path_marker(self) -> str:
        """The name of the column that tells whether a fact's code lies below the domain's path."""
        return f"below_{self.name}_path"

    def has_code(self) -> Column:
        code = col("concept_cd")
        condition = (
            col(self.path_marker) if self.path else starts_with_any(code, self.prefixes)
        )
        if self.without_prefixes:
            condition &= ~starts_with_any(code, self.without_prefixes)
        if self.without_codes:
            condition &= ~code.isin(*self.without_codes)
        if self.only_codes is not None:
            condition &= code.isin(*self.only_codes)
        return (
            condition & col("nval_num").isNotNull() if self.needs_value else condition
        )


# Diabetes diagnoses and HbA1c define the outcome, so they must not become features.
DIAGNOSES = Domain(
    "diagnoses", ("ICD",), without_prefixes=(*TYPE2_PREFIXES, ICD9_DIABETES)
)
LABS = Domain(
    "labs",
    ("LOINC",),
    without_codes=A1C_CODES,
    needs_value=True,
    columns=RESULT_COLUMNS,
)
# A study narrows this domain to the clinicians' list.
LISTED_LABS = replace(LABS, name="listed_labs")
A1C = Domain("a1c", A1C_CODES, needs_value=True, columns=RESULT_COLUMNS)
MEDICATIONS = Domain(
    "medications", ("RXNORM",), period=Period.LOOKBACK_AND_INDEX, columns=DOSE_COLUMNS
)
VITALS = Domain(
    "vitals",
    ("VIT|BMI", "VIT|DIASTOLIC", "VIT|SYSTOLIC", "VIT|WT"),
    columns=RESULT_COLUMNS,
)
HEIGHT = Domain(
    "height", path="\\i2b2\\Vitals\\H", period=Period.ANY_TIME, columns=RESULT_COLUMNS
)
TOBACCO = Domain("tobacco", ("VIT|SMK", "VIT|TOB"))
SCREENING = Domain(
    "screening",
    path="\\i2b2\\SDH\\",
    period=Period.BEFORE_INDEX,
    columns=("quantity_num",),
)

CLINICAL_DOMAINS = (DIAGNOSES, MEDICATIONS, LABS)
MODEL_DOMAINS = (*CLINICAL_DOMAINS, VITALS, HEIGHT)
TRAINING_DOMAINS = (DIAGNOSES, MEDICATIONS, LISTED_LABS, VITALS, HEIGHT)
ALL_DOMAINS = (*MODEL_DOMAINS, TOBACCO, SCREENING)


class Records(NamedTuple):
    """The facts of several domains in one frame, whose column ``MEMBERSHIP`` has a bit for each domain.

    A copy that is partitioned by that column lets every domain be read without touching the others.
    """

    frame: DataFrame
    domains: Sequence[Domain]

    def of(self, domain: Domain) -> DataFrame:
        """The facts of one domain, with those of its columns that the frame has."""
        is_member = (
            col(DOMAIN_BITMASK_COLUMN).bitwiseAND(1 << self.domains.index(domain)) != 0
        )
        present = self.frame.columns
        return self.frame.filter(is_member).select(
            *(c for c in (*EVENT_COLUMNS, *domain.columns) if c in present)
        )


def extract_patient_records(
    facts: DataFrame,
    patients: DataFrame,
    domains: Sequence[Domain],
    lookback_years: int = 1,
    concepts: DataFrame | None = None,
    hot: HotKeySource | None = None,
) -> Records:
    """The facts of ``patients`` that belong to any of the domains.

    One pass over the facts serves all domains. ``patients`` has one row per patient, with ``index_start_date``;
    ``concepts`` is needed for domains that are defined by a path. ``hot`` knows the patients with very many facts.
    """
    time = col("start_date")
    start = col("lookback_start")
    index = col("index_start_date")
    visits = patients.select(
        PATIENT, add_years(index, -lookback_years).alias("lookback_start"), index
    )
    codes = {domain: domain.has_code() for domain in domains}

    def in_period(start: Column, index: Column) -> list[Column]:
        return [domain.period.holds(time, start, index) for domain in codes]

    candidates = codes.values()
    if not is_small(facts):
        # The span of all look-backs lets the scan skip row groups, and keeps most facts out of the join.
        span = visits.agg(
            F.min(start).cast("string"), F.max(index).cast("string")
        ).first()
        candidates = [
            has_code & holds
            for has_code, holds in zip(candidates, in_period(*map(clock_time, span)))
        ]
    marked = _with_path_flags(facts, concepts, domains)
    hot = hot or partial(find_hot_keys, facts, [PATIENT])
    # The codes are classified before the join, so that the join and the steps after it compare only numbers.
    classified = marked.filter(any_of(candidates)).withColumn(
        DOMAIN_BITMASK_COLUMN, _build_bitmask(codes.values())
    )
    joined = join_lookup(classified, visits, PATIENT, hot=hot)

    columns = dict.fromkeys(column for domain in domains for column in domain.columns)
    membership = col(DOMAIN_BITMASK_COLUMN).bitwiseAND(
        _build_bitmask(in_period(start, index))
    )
    own = joined.filter(membership != 0).select(
        *EVENT_COLUMNS, *columns, membership.alias(DOMAIN_BITMASK_COLUMN)
    )
    return Records(own, domains)


def collect_filter_codes(listed: DataFrame) -> tuple[str, ...] | None:
    """The distinct ``concept_cd`` of a list, or None if they are too many to name in a filter."""
    rows = (
        listed.select("concept_cd")
        .dropna()
        .distinct()
        .limit(MAX_NAMED_CODES + 1)
        .collect()
    )
    return (
        tuple(sorted(row.concept_cd for row in rows))
        if len(rows) <= MAX_NAMED_CODES
        else None
    )


def with_concept_name(rows: DataFrame, concepts: DataFrame, name: str) -> DataFrame:
    """Keep the rows whose code is a known concept, and add the name at the code's first path as column ``name``."""
    names = concepts.groupBy("concept_cd").agg(
        min_by("name_char", "concept_path").alias(name)
    )
    columns = list(rows.columns)
    columns.insert(columns.index("concept_cd") + 1, name)
    return join_lookup(rows, names, "concept_cd").select(*columns)


def _build_bitmask(conditions: Iterable[Column]) -> Column:
    return sum_of(
        flag(condition) * (1 << bit) for bit, condition in enumerate(conditions)
    )


def _with_path_flags(
    facts: DataFrame, concepts: DataFrame | None, domains: Sequence[Domain]
) -> DataFrame:
    below = {
        domain.path_marker: col("concept_path").startswith(domain.path)
        for domain in domains
        if domain.path
    }
    if not below:
        return facts
    named = {
        marker: collect_filter_codes(concepts.filter(condition))
        for marker, condition in below.items()
    }
    if None not in named.values():
        # Unlike a join, this lets the filter of all domains reach the scan.
        return facts.withColumns(
            {marker: col("concept_cd").isin(*codes) for marker, codes in named.items()}
        )
    markers = (bool_or(condition).alias(marker) for marker, condition in below.items())
    codes = concepts.filter(any_of(below.values())).groupBy("concept_cd").agg(*markers)
    return join_lookup(facts, codes, "concept_cd", "left")

"""Helpers for building small input tables and running jobs on them. All patients and records are synthetic."""

from __future__ import annotations

import inspect
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cohortloom.jobs import JOBS
from cohortloom.operators.sizing import HOT_KEY_SETTING, SMALL_INPUT_SETTING
from cohortloom.sources.schemas import I2B2_EXPORT, SCHEMAS

INDEX_TIME = "2016-06-01 10:00"
INPUT_TABLES = [name for name in SCHEMAS if name not in (*I2B2_EXPORT, "omop_cvs")]

# Tables that allow duplicate rows, mapped to their nullable columns.
NULLABLE_COLUMNS = {
    "observation_fact": ("nval_num", "units_cd", "quantity_num", "import_date"),
    "index_visit": (),
    "zcta_cvs": ("fact",),
    "omop_measurement": (
        "measurement_source_value",
        "value_as_number",
        "unit_source_value",
    ),
    "omop_condition": ("vocabulary_id", "concept_code"),
    "omop_drug": ("concept_code", "ancestor_drug_concept_name"),
}
KEYED_TABLES = (
    "patient_dimension",
    "concept_dimension",
    "rx_ingredient",
    "omop_person",
)
# Synthetic, deliberately corrupted values, by data type.
EDGE_CASE_VALUES = {
    "string": [
        "",
        " ",
        "a\r\n",
        ":",
        "/",
        '`"',
        "(none)",
        "UNK",
        "é",
        "É",
        "𝒳",
        "outcome",
        "LOINC:",
        "ICD9CM",
    ],
    "double": [0.0, -0.0, -100.0, 6.5, 9.0, 65.0, 1e6],
    "array<string>": [[], [None], [""], ["bmi"]],
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def visit(patient: int, when: str = INDEX_TIME, age: int | None = 40) -> dict:
    return {
        "patient_num": patient,
        "index_start_date": parse_timestamp(when),
        "age_at_encounter_date": age,
    }


def make_fact(
    patient: int,
    code: str,
    when: str = "2016-01-01",
    value=None,
    unit=None,
    encounter: int = 1,
    **overrides,
) -> dict:
    event = {
        "patient_num": patient,
        "encounter_num": encounter,
        "concept_cd": code,
        "start_date": parse_timestamp(when),
    }
    return {**event, "nval_num": value, "units_cd": unit, **overrides}


def concept(code: str, path: str | None = None, name: str | None = None) -> dict:
    return {
        "concept_path": path or f"\\i2b2\\Other\\{code}\\",
        "concept_cd": code,
        "name_char": name,
    }


def make_code_lines(**files: list[str]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> Path:
    """Write all input tables. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in {*INPUT_TABLES, *tables}:
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return folder


def read_tables(folder: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def write_fuzzed_tables(source: Path, folder: Path) -> Path:
    """Write a shuffled copy of the tables, injecting nulls, edge cases and duplicates where the schemas allow."""
    rng = random.Random(7)
    tables = read_tables(source)
    for name, rows in tables.items():
        nullable_columns = (
            SCHEMAS[name].names[1:]
            if name in KEYED_TABLES
            else NULLABLE_COLUMNS.get(name, ())
        )
        edge_cases = {
            column: EDGE_CASE_VALUES.get(
                SCHEMAS[name][column].dataType.simpleString(), [None]
            )
            for column in nullable_columns
        }
        for row in rows:
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.05}
            )
            row.update(
                {
                    column: rng.choice(edge_cases[column])
                    for column in nullable_columns
                    if rng.random() < 0.03
                }
            )
        if name in NULLABLE_COLUMNS:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def run_job(
    name: str, spark: SparkSession, source: Path, output: Path, **options
) -> DataFrame:
    """Run a job by name, passing the output directory if the job accepts one."""
    job = JOBS[name]
    if "output" in inspect.signature(job).parameters:
        options["output"] = output
    return job(spark, source, **options)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so any previous values are not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def force_skew_handling(spark: SparkSession) -> AbstractContextManager:
    """Treat every input as large and every key with more than 20 rows as a hot key."""
    return session_settings(
        spark,
        {
            SMALL_INPUT_SETTING: "0",
            HOT_KEY_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )

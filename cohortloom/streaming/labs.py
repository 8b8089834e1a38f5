"""Maintain the latest result per patient and lab from a stream of facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from cohortloom.clinical import PATIENT
from cohortloom.clinical.labs import RECENCY_ORDER_COLUMNS, filter_numeric_results
from cohortloom.sources.keyed import KeyedTable
from cohortloom.sources.locations import Location
from cohortloom.sources.schemas import DOUBLE, LONG, TEXT, TIME, columns
from cohortloom.streaming.runs import run_available_now

KEYS = (PATIENT, "concept_cd")
SCHEMA = columns(
    patient_num=LONG,
    concept_cd=TEXT,
    start_date=TIME,
    encounter_num=LONG,
    nval_num=DOUBLE,
    n_results=LONG,
)


def update_latest_labs(facts: DataFrame, folder: Location) -> KeyedTable:
    """Upsert the facts that arrived since the last call into the table under ``folder``.

    With one row per patient and lab, the table is too large to duplicate in the state store, so it serves as the
    state itself. Merges are versioned by batch ID, which prevents double counting when a micro-batch is replayed.
    """
    table = KeyedTable(folder / "latest_labs", SCHEMA, KEYS, _get_latest_results)

    def upsert(results: DataFrame, batch_id: int) -> None:
        table.merge(results, version=batch_id + 1)

    results = (
        filter_numeric_results(facts)
        .withColumn("n_results", lit(1).cast("long"))
        .select(*SCHEMA.names)
    )
    run_available_now(folder, {"latest_labs": results.writeStream.foreachBatch(upsert)})
    return table


def _get_latest_results(results: DataFrame) -> DataFrame:
    latest = results.groupBy(*KEYS).agg(
        F.max(struct(*RECENCY_ORDER_COLUMNS)).alias("row"),
        F.sum("n_results").alias("n_results"),
    )
    return latest.select(*KEYS, "row.*", "n_results")

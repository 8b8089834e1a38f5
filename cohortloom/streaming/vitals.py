"""Data quality checks on a stream of vital signs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, trunc, when

from cohortloom.clinical.domains import EVENT_COLUMNS, RESULT_COLUMNS
from cohortloom.functions.dates import year_month
from cohortloom.functions.measures import VITAL_PREFIXES, is_plausible, code_to_vital
from cohortloom.functions.text import starts_with_any
from cohortloom.sources.keyed import ReplacingTable
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import materialized
from cohortloom.streaming.runs import run_available_now

STATUSES = ACCEPTED, OUT_OF_RANGE, MISSING = "accepted", "out_of_range", "missing"


def validate_readings(facts: DataFrame) -> DataFrame:
    """Filter the facts to vital signs and add the ``vital`` and ``status`` columns."""
    code = col("concept_cd")
    value = col("nval_num")
    readings = facts.filter(starts_with_any(code, VITAL_PREFIXES.values()))
    status = (
        when(value.isNull(), MISSING)
        .when(is_plausible(col("vital"), value), ACCEPTED)
        .otherwise(OUT_OF_RANGE)
    )
    return readings.select(
        *EVENT_COLUMNS, *RESULT_COLUMNS, code_to_vital(code).alias("vital")
    ).withColumn("status", status)


def aggregate_monthly_quality(readings: DataFrame) -> DataFrame:
    """Count readings by status and average the accepted values, per vital sign and observation month."""
    counts = [
        count_if(col("status") == status).alias(f"n_{status}") for status in STATUSES
    ]
    mean = avg(when(col("status") == ACCEPTED, col("nval_num"))).alias("mean_value")
    month = trunc(col("start_date").cast("date"), "month").alias("year_month")
    # Format the month after aggregating to avoid formatting a date for every reading.
    return (
        readings.groupBy("vital", month)
        .agg(*counts, mean)
        .withColumn("year_month", year_month(col("year_month")))
    )


def update_vital_checks(facts: DataFrame, folder: Location) -> ReplacingTable:
    """Validate the facts that arrived since the last call and return the table of monthly counts.

    Invalid readings are written to the ``quarantine`` directory exactly once. Late readings count towards their
    observation month, so there is no watermark; the state is one row per vital sign and month.
    """
    readings = validate_readings(facts)
    monthly_stats = aggregate_monthly_quality(readings)
    table = ReplacingTable(
        folder / "monthly_quality", monthly_stats.schema, ["vital", "year_month"]
    )

    def upsert(counts: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch is not merged again, but it must still be computed for the streaming state to advance.
        with materialized(counts) as updates:
            table.replace(updates, version=batch_id + 1)

    quarantine_writer = readings.filter(col("status") != ACCEPTED).writeStream.format(
        "parquet"
    )
    writers = {
        "monthly_quality": monthly_stats.writeStream.outputMode("update").foreachBatch(
            upsert
        ),
        "quarantine": quarantine_writer.option("path", str(folder / "quarantine")),
    }
    run_available_now(folder, writers)
    return table

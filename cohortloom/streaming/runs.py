"""Run streaming queries as scheduled incremental jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter

from cohortloom.sources.locations import Location


def run_available_now(
    folder: Location, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named queries concurrently until they have processed all files added since their last run.

    Checkpoints are stored under ``folder``, next to the corresponding output tables.
    """
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint = str(folder / f"checkpoints/{name}")
            queries.append(
                writer.option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 12


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Result], threads: int = MAX_THREADS
) -> list[Result]:
    """Run the tasks concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = MAX_THREADS,
) -> list[Result]:
    """Apply ``func`` to all items concurrently and return the results in order."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), threads=threads
    )

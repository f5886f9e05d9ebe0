"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_THREADS = 20


def run_in_parallel(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Call ``action`` for each name in a thread pool, so small jobs can use idle executors.

    Threads inherit the caller's job group, scheduler pool and context variables. Waits for all
    calls to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}

"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Limit concurrency because every fit caches its own copy of the training data.
MAX_CONCURRENT_FITS = 5

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    Threads inherit the caller's job group and scheduler pool. Training is a sequence of short jobs
    with the cluster idle in between, so concurrent fits improve utilization.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        # Wrap once per item so that threads never share job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

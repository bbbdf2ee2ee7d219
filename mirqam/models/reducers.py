"""Limit the number of reduce tasks in shuffles during an MLlib fit."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

REDUCERS_SETTING = "spark.default.parallelism"

# Concurrent fits share the setting, so it is reference-counted and unset by the last to finish.
_lock = Lock()
_holders = 0


@contextmanager
def one_reducer_per_core(spark: SparkSession, map_tasks: int) -> Iterator[None]:
    """Temporarily limit RDD shuffles of ``map_tasks`` partitions to one reducer per core.

    Without ``spark.default.parallelism``, a shuffle has one reducer per map task, so its block
    count is quadratic. MLlib has no parameter for this, so the setting is pinned to the reported
    default parallelism for the whole SparkContext. A user-configured value is left unchanged.
    """
    global _holders
    sc = spark.sparkContext
    # Use the live SparkConf, since ``getConf`` returns a copy.
    conf = sc._jsc.sc().conf()
    with _lock:
        cores = sc.defaultParallelism
        should_limit = map_tasks > cores and (
            _holders > 0 or not conf.contains(REDUCERS_SETTING)
        )
        if should_limit:
            conf.set(REDUCERS_SETTING, str(cores))
            _holders += 1
    try:
        yield
    finally:
        if should_limit:
            with _lock:
                _holders -= 1
                if not _holders:
                    conf.remove(REDUCERS_SETTING)

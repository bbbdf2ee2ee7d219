"""Tune partition counts for tables that are small relative to the cluster.

Spark sizes scan tasks by bytes alone. That works well for large tables, so they are left unchanged.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_MIN_TASK_BYTES = 128 << 10
# Spark's default minimum and maximum file split sizes.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with low parallelism across the available cores.

    Cleaning text costs far more than reading it, and a table with few files or row groups would
    leave most cores idle.
    """
    num_partitions = choose_scan_partitions(df)
    return df.repartition(num_partitions) if num_partitions else df


def choose_scan_partitions(df: DataFrame) -> int | None:
    """Return the target partition count for a scan, or None if no repartition is needed."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        num_partitions < 2
        or size_bytes > num_cores * _MAX_SPLIT_BYTES
        or len(df._jdf.inputFiles()) >= num_partitions
    ):
        return None
    if (
        size_bytes > num_cores * _MIN_SPLIT_BYTES
        and 2 * _count_non_empty_partitions(df) > num_partitions
    ):
        return None
    return num_partitions


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan's small partitions without a shuffle.

    Iterative optimizers make hundreds of short passes, where startup overhead dominates tiny tasks.
    """
    num_partitions = max(1, math.ceil(_estimate_size_bytes(df) / _MIN_SPLIT_BYTES))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(num_partitions) if num_partitions < num_cores else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _count_non_empty_partitions(df: DataFrame) -> int:
    """Count non-empty partitions. No columns are scanned, so Parquet only reads file footers."""
    return df.select(spark_partition_id()).distinct().count()

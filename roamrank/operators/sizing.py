"""Estimate DataFrame sizes and choose the degree of parallelism."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from roamrank import limits
from roamrank.sources import scratch

# Below these sizes, task overhead outweighs the benefit of more parallelism.
_MIN_TASK_ROWS = 50_000
_MIN_COMPUTE_TASK_BYTES = 64 << 10

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

# Caps memory use: working arrays are many times larger than the history cells, and are per core.
_MAX_CHUNK_CELLS = 200_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: exact for files, high for derived data. Runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def stage_unless_small(df: DataFrame) -> DataFrame:
    """Stage a DataFrame derived from a large table, unless the optimizer estimates it is small.

    Staging avoids recomputation on reuse. If the result turns out to be small, it can also be
    joined back without shuffling the large table.
    """
    return df if is_small(df) else scratch.stage(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the ``with`` block. An already cached DataFrame is left untouched."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        # Materialize eagerly so it is computed once and later plans see its partitioning.
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the broadcast row limit."""
    max_rows = limits.BROADCAST_ROWS.of(df.sparkSession)
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def repartition_for_compute(df: DataFrame, key: str) -> DataFrame:
    """Repartition compute-heavy input across cores when it is too small for Spark to split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = math.inf if df.isStreaming else estimated_bytes(df)
    if not _MIN_COMPUTE_TASK_BYTES < size_bytes < cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(
        min(cores, math.ceil(size_bytes / _MIN_COMPUTE_TASK_BYTES)), key
    )


def full_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even while it is still scaling up."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def slice_count(df: DataFrame) -> int:
    """Return a size-based partition count for sorting ``df``, with at least one per core."""
    spark = df.sparkSession
    partitions_by_size = min(
        estimated_bytes(df) // _MIN_SPLIT_BYTES, full_parallelism(spark)
    )
    return max(spark.sparkContext.defaultParallelism, partitions_by_size)


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that uses the available cores and fits each partition in memory."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_TASK_ROWS)
    )
    return max(1, usable_cores, math.ceil(num_rows / limits.TASK_ROWS.of(spark)))


def chunk_cells(spark: SparkSession) -> int:
    """Return how many history cells a Python worker processes at once, regardless of task size."""
    return min(limits.TASK_ROWS.of(spark), _MAX_CHUNK_CELLS)

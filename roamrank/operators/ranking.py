"""Ranking, top-N and running totals that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.operators import joins, sizing
from roamrank.sources import scratch

Order = Sequence[Column | str]


def top_overall(rows: DataFrame, order: Order, n: int, name: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, with a 1-based rank as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_number.alias(name), "*")


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, n: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank.

    Spark limits each group to ``n`` rows per input partition before the shuffle, so hot keys do
    not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= n)


def numbered(
    rows: DataFrame, order: Order, name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return running_totals(rows, order, {name: F.lit(1)}, group)


def add_row_number_per_id(
    rows: DataFrame, order: Order, name: str, key: str
) -> DataFrame:
    """Add row numbers like :func:`numbered`, optimized for many groups with few hot keys.

    Most keys use one shuffle and a standard window. Only keys that exceed both the partition size
    and the task row limit are range-partitioned.
    """
    hot_keys = joins.find_hot_keys(
        rows, key, min_rows=limits.TASK_ROWS.of(rows.sparkSession)
    )
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint")
    )
    if not hot_keys:
        return rows.withColumn(name, row_number)
    is_hot = joins.salt_bucket_count(key, hot_keys) > 1
    numbered_hot_rows = numbered(rows.filter(is_hot), order, name, [key])
    return (
        rows.filter(~is_hot).withColumn(name, row_number).unionByName(numbered_hot_rows)
    )


def running_totals(
    rows: DataFrame,
    order: Order,
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add per-group running totals of each non-null amount using a parallel prefix sum.

    A standard window would sort an entire group, or the entire table, in one task. This function
    range-partitions the rows, sums each partition independently, then adds the group's total from
    preceding partitions as an offset. Rows that tie on group and order must be identical.
    """
    partitioned = _range_partition(rows, [*group, *order])
    start = Window.unboundedPreceding
    window = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(start, 0)
    # Range boundaries are sampled, so materialize the result before reading it twice.
    local_totals = scratch.stage(
        partitioned.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )
    )

    join_key = F.struct("_slice", *group).alias("_part")
    preceding = Window.partitionBy(*group).orderBy("_slice").rowsBetween(start, -1)
    offset_cols = [
        F.sum(F.sum(amount)).over(preceding).alias(name)
        for name, amount in amounts.items()
    ]
    offsets = (
        local_totals.groupBy("_slice", *group)
        .agg(
            F.struct(*offset_cols).alias("_carry"),
            F.count("*").over(preceding).alias("_slices_before"),
        )
        .filter(F.col("_slices_before") > 0)
        .select(join_key, "_carry")
    )
    # Only a partition's first group can start earlier, so there is at most one offset row each.
    joined = local_totals.select("*", join_key).join(
        F.broadcast(offsets), "_part", "left"
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col("_carry")[name]) for name in amounts
    }
    return joined.withColumns(totals).drop("_part", "_slice", "_carry")


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_slice``, with one task each."""
    # An explicit count stops AQE from coalescing partitions whose rows compress well.
    num_partitions = sizing.slice_count(rows)
    # A unique tiebreaker lets duplicate rows span several partitions. Sorting first keeps it
    # deterministic across task retries.
    return (
        rows.sortWithinPartitions(*order)
        .withColumn("_serial", F.monotonically_increasing_id())
        .repartitionByRange(num_partitions, *order, "_serial")
        .select(*rows.columns, F.spark_partition_id().alias("_slice"))
        .repartitionById(num_partitions, "_slice")
    )

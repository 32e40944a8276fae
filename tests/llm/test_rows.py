"""Tests that per-key copy counts are applied without shuffling a key's rows into one partition."""

from collections import Counter

from pyspark.sql import functions as F

from roamrank.llm import rows
from roamrank.sources import scratch
from tests.comparison import assert_same_rows, physical_plan, rows_of
from tests.llm import made_up

ROWS_SCHEMA = "doc_id bigint, place bigint"
COPY_COUNTS_SCHEMA = "key bigint, alike bigint, copies bigint"


def repeat_rows(docs, copy_counts):
    staged = scratch.stage(
        made_up.create_df(docs.sparkSession, copy_counts, COPY_COUNTS_SCHEMA)
    )
    return rows.replicate_rows(docs, F.col("doc_id"), staged)


def test_evenly_divisible_copy_counts_skip_sort(spark):
    docs = made_up.create_df(spark, [(1, 0), (2, 0), (3, 0), (3, 1)], ROWS_SCHEMA)
    result = repeat_rows(docs, [(1, 1, 3), (3, 2, 2)])
    assert "Sort" not in physical_plan(result)
    assert_same_rows(result, [(1, 0)] * 3 + [(3, 0), (3, 1)])


def test_hot_key_copies_are_balanced_across_rows_and_partitions(spark, as_if_large):
    docs = made_up.create_df(
        spark, [(1, position) for position in range(3_000)] + [(2, -1)], ROWS_SCHEMA
    )
    result = repeat_rows(docs, [(1, 3_000, 4_000), (2, 1, 2)])
    actual = rows_of(result.select("place", F.spark_partition_id()))

    copies_per_row, rows_per_partition = map(Counter, zip(*actual))
    assert Counter(copies_per_row.values()) == {1: 2_000, 2: 1_001}
    assert max(rows_per_partition.values()) < len(actual) / 2


def test_row_selection_within_key_is_independent_of_partitioning_and_order(spark):
    docs = made_up.create_df(
        spark, [(1, position) for position in range(50)], ROWS_SCHEMA
    )
    docs = docs.withColumn("tags", F.create_map(F.lit("unorderable"), "place"))
    input_dfs = docs.repartition(3), docs.orderBy(F.desc("place"))
    first, second = (
        rows_of(repeat_rows(df, [(1, 50, 1)]).select("place")) for df in input_dfs
    )
    assert first == second and len(first) == 1

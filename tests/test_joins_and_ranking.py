"""Check that skew-aware join and ranking operators match native Spark and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.operators import joins, ranking, sizing
from roamrank.sources import scratch
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 10 > 1, F.col("id") % 1009)
    return spark.range(0, 40_000, 1, 16).select(
        key.alias("key"), (F.col("id") % 3).alias("value")
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(skewed, table, how, as_if_large):
    assert_same_rows(
        joins.lookup_join(skewed, table, "key", how), skewed.join(table, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(
    skewed, table, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    assert largest_partition_fraction(skewed.join(table, "key", "left")) > 0.5
    assert (
        largest_partition_fraction(joins.lookup_join(skewed, table, "key", "left"))
        < 0.25
    )


def test_hot_keys_include_null_and_exclude_rare_keys(skewed):
    assert joins.find_hot_keys(skewed, "key").keys() == {7, None}


def test_many_hot_keys_are_salted_with_few_case_branches(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2000"})
    df = spark.range(1, 400_000).select(F.floor(F.sqrt("id")).alias("key"))
    buckets_by_key = joins.find_hot_keys(df, "key")

    bucket_counts_df = df.select(
        "key", joins.salt_bucket_count("key", buckets_by_key)
    ).distinct()

    assert (
        len(buckets_by_key) >= 500
        and str(joins.salt_bucket_count("key", buckets_by_key)).count("WHEN") < 10
    )
    assert all(
        count == buckets_by_key.get(key, 1) for key, count in rows_of(bucket_counts_df)
    )


def test_salted_join_rejects_join_type_that_duplicates_lookup_rows(skewed, table):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed, table, ["key"], "full", {7: 2})


def test_row_numbering_matches_window_with_hot_and_null_keys(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy(F.desc("value"))
    expected = skewed.withColumn("place", F.row_number().over(window))
    assert_same_rows(
        ranking.numbered(skewed, [F.desc("value")], "place", ["key"]), expected
    )


def test_row_numbering_splits_duplicate_rows_across_slices(
    spark, either_route, monkeypatch
):
    staged_dfs, original_stage = [], scratch.stage
    monkeypatch.setattr(
        scratch,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    duplicates_df = spark.range(0, 8_000, 1, 1).select((F.col("id") * 0).alias("value"))

    numbered_df = ranking.numbered(duplicates_df, ["value"], "place")

    assert rows_of(numbered_df) == [(0, row_number) for row_number in range(1, 8_001)]
    slices = staged_dfs[0].select("_slice", F.input_file_name()).distinct().collect()
    assert len(slices) == len({file for _, file in slices}) >= 3


def test_row_numbering_slices_only_hot_keys(skewed, as_if_large, monkeypatch):
    staged_dfs, original_stage = [], scratch.stage
    monkeypatch.setattr(
        scratch,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))

    numbered_df = ranking.add_row_number_per_id(skewed, ["value"], "place", "key")

    assert_same_rows(numbered_df, skewed.withColumn("place", row_number))
    assert rows_of(staged_dfs[0].select("key").distinct()) == [(None,), (7,)]


def test_running_totals_accumulate_across_slices(table, as_if_large):
    totals_df = ranking.running_totals(
        table, ["key"], {"sum": F.col("double"), "place": F.lit(1)}
    )
    assert rows_of(totals_df) == [
        (key, 2 * key, key * (key + 1), key + 1) for key in range(900)
    ]


def test_collect_if_small_respects_broadcast_threshold(table, configure):
    configure({limits.BROADCAST_ROWS.key: "900"})
    assert sizing.collect_if_small(table).num_rows == 900
    configure({limits.BROADCAST_ROWS.key: "899"})
    assert sizing.collect_if_small(table) is None


def test_limits_must_be_positive(spark, configure):
    configure({limits.TASK_ROWS.key: "0"})
    with pytest.raises(ValueError, match=limits.TASK_ROWS.key):
        limits.TASK_ROWS.of(spark)


def test_nested_cache_context_preserves_outer_cache(table):
    with sizing.cached(table):
        with sizing.cached(table.select("key", "double")):
            pass
        assert table.storageLevel.useMemory
    assert not table.storageLevel.useMemory

"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.hashing import SEED
from roamrank.operators import sizing

_SAMPLE_FRACTION = 0.01

# A key is hot if its row count exceeds the average partition size divided by this number.
_PARTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose first join key is a possibly skewed id, to an unskewed ``lookup_df``.

    If either side is small, rely on Spark's automatic broadcast. Otherwise, detect hot keys from
    a sample and salt them. Pass ``like`` to sample it instead of ``df`` when ``df`` is a stream
    or expensive to recompute. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    sample_source = df if like is None else like
    if sizing.is_small(lookup_df) or sizing.is_small(sample_source):
        return df.join(lookup_df, join_keys, how)
    return salted_join(
        df, lookup_df, join_keys, how, find_hot_keys(sample_source, join_keys[0])
    )


def find_hot_keys(
    df: DataFrame, key: str, parts: int | None = None, min_rows: int = 0
) -> dict[int | None, int]:
    """Return a salt bucket count for each id with more than ``1 / parts`` of the sampled rows.

    The default threshold is a quarter of a shuffle partition. Each bucket count is a power of two
    that brings the bucket size within the threshold. Only ids with an estimated ``min_rows`` rows
    or more are included, and the result has at most ``parts`` entries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts or _PARTS_PER_PARTITION * num_partitions
    counts = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, SEED)
        .rollup(key)
        .agg(F.grouping(key).alias("is_total"), F.count("*").alias("rows"))
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(parts + 1)
    )
    candidates = [row for row in counts[1:] if row.rows >= _SAMPLE_FRACTION * min_rows]
    ratios = {row[key]: parts * row.rows / counts[0].rows for row in candidates}
    return {
        value: 2 ** math.ceil(math.log2(ratio))
        for value, ratio in ratios.items()
        if ratio > 1
    }


def salt_bucket_count(key: str, bucket_counts: Mapping[int | None, int]) -> Column:
    """Return the salt bucket count for each row's id, given the result of :func:`find_hot_keys`."""
    # One set lookup per distinct bucket count keeps the generated code small enough to compile.
    num_buckets = F.when(F.isnull(key), bucket_counts.get(None, 1))
    for count in sorted(set(bucket_counts.values())):
        ids = [
            value
            for value in bucket_counts
            if value is not None and bucket_counts[value] == count
        ]
        num_buckets = num_buckets.when(F.col(key).isin(ids), count)
    return num_buckets.otherwise(1)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    bucket_counts: Mapping[int | None, int],
    by: str | None = None,
) -> DataFrame:
    """Join with each hot id salted into ``bucket_counts[id]`` buckets, replicating its lookup rows.

    The salt comes from the column ``by``, or from the input partition id by default. The partition
    id also spreads identical rows and, unlike a random salt, is stable across task retries.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join would repeat the copied table rows")
    if not bucket_counts:
        return df.join(lookup_df, list(join_keys), how)
    num_buckets = salt_bucket_count(join_keys[0], bucket_counts)
    salt_source = F.xxhash64(by) if by else F.spark_partition_id()
    salted = df.withColumn("_salt", F.pmod(salt_source, num_buckets).cast("int"))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")

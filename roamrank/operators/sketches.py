"""Approximate aggregates from fixed-size sketches that merge across partitions despite skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.ratings import has_ids

# HyperLogLog sketches have 2^14 registers, for a standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def overview(ratings: DataFrame) -> DataFrame:
    """Summarize row count, approximate distinct ids and pairs, and density in one row and pass."""
    pair_hash = F.when(has_ids(), F.xxhash64("user_id", "dest_id"))
    counts = ratings.agg(
        F.count("*").alias("num_ratings"),
        F.hll_sketch_estimate(_sketch("user_id")).alias("num_users"),
        F.hll_sketch_estimate(_sketch("dest_id")).alias("num_destinations"),
        F.hll_sketch_estimate(_sketch(pair_hash)).alias("num_pairs"),
    )
    num_cells = F.col("num_users").cast("double") * F.col("num_destinations")
    return counts.withColumn(
        "density_pct", F.try_divide(100 * F.col("num_pairs"), num_cells)
    )


def reach_summaries(valid: DataFrame) -> DataFrame:
    """Return ``num_ratings`` and a mergeable HLL sketch of ``travelers`` for each destination."""
    return valid.groupBy("dest_id").agg(
        F.count("*").alias("num_ratings"), _sketch("user_id").alias("travelers")
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Replace each summary's sketch with its approximate distinct count, ``num_users``."""
    return summaries.withColumn("num_users", F.hll_sketch_estimate("travelers")).drop(
        "travelers"
    )


def reach(summaries: DataFrame, *group: Column | str) -> DataFrame:
    """Aggregate reach summaries into rating counts and approximate distinct travelers per group.

    Summaries from different days or sources can be unioned first without double-counting travelers.
    """
    merged = summaries.groupBy(*group).agg(
        F.sum("num_ratings").alias("num_ratings"),
        F.hll_union_agg("travelers").alias("travelers"),
    )
    return estimate_reach(merged)


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the absolute error per destination."""
    error = F.abs(F.col("prediction") - F.col("rating")).alias("error")
    summaries = (
        predictions.select("dest_id", error)
        .groupBy("dest_id")
        .agg(
            F.count("*").alias("num_scored"),
            F.percentile_approx(
                "error", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
            F.max("error").alias("max_error"),
        )
    )
    quantiles = [
        F.col("at")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return summaries.select("dest_id", "num_scored", *quantiles, "max_error")


def _sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, _REGISTER_BITS)

"""Baseline model with additive destination and traveler biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.operators.matrix import RatingMatrix, union_sides
from roamrank.sources import scratch


def compute_adjusted_ratings(
    valid_ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return ``side, id, num_rows, adjusted_rating``, adding each id's bias to the global mean.

    Each iteration fits the destination biases with the traveler biases fixed, then the reverse.
    ``damping`` acts like that many extra rows at the mean, shrinking the biases of ids with few
    ratings toward zero.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    with RatingMatrix(valid_ratings) as matrix:
        global_mean = matrix.summary.mean_rating or 0.0
        residual = F.sum(
            F.col("total") - F.col("rows") * (global_mean + F.col("offset"))
        )
        count = F.sum("rows")
        bias_aggs = count.alias("num_rows"), (residual / (count + damping)).alias(
            "offset"
        )

        cells = matrix.cells.withColumn("offset", F.lit(0.0))
        for _ in range(iterations):
            dest_biases = scratch.stage(cells.groupBy("dest_id").agg(*bias_aggs))
            cells = matrix.join_destinations(matrix.cells, dest_biases)
            user_biases = cells.groupBy("user_id").agg(*bias_aggs)
            cells = matrix.join_travelers(matrix.cells, user_biases)
        biases = union_sides(scratch.stage(user_biases), dest_biases)
    return biases.withColumn("adjusted_rating", global_mean + F.col("offset")).drop(
        "offset"
    )

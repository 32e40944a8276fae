"""Fits factors on one side of the model while the other side is held fixed.

Spark sums each id's normal equations with an ordinary aggregation, so a hot key is pre-aggregated
in every partition like any other key. Only the resulting small systems are solved in Python.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import batches, ridge, vectors
from roamrank.model import ALSSettings
from roamrank.operators import joins


def normal_equations(rank: int) -> list[Column]:
    """Build the ``gram`` (upper triangle) and ``moment`` aggregates over ``features, rating``."""
    elements = vectors.element_exprs("features", rank)
    gram = (f"sum({a} * {b})" for a, b in combinations_with_replacement(elements, 2))
    moment = (f"sum(rating * {element})" for element in elements)
    return [
        F.expr(f"array({', '.join(gram)}) AS gram"),
        F.expr(f"array({', '.join(moment)}) AS moment"),
    ]


def ridge_solution(reg_param: float) -> Column:
    """Return a column that solves ``(gram + reg_param * rows * I) x = moment`` for ``x``."""
    return F.arrow_udf(_solve_ridge_batch, "array<double>")(
        "gram", "moment", F.col("rows") * float(reg_param)
    )


def fold_in(
    valid_ratings: DataFrame,
    dest_factors: DataFrame,
    settings: ALSSettings,
    like: DataFrame | None = None,
) -> DataFrame:
    """Fit ``user_id, features`` for every user who rated a destination in ``dest_factors``."""
    sums = (
        joins.lookup_join(valid_ratings, dest_factors, "dest_id", like=like)
        .groupBy("user_id")
        .agg(F.count("*").alias("rows"), *normal_equations(settings.rank))
    )
    return sums.select("user_id", ridge_solution(settings.reg_param).alias("features"))


def _solve_ridge_batch(
    grams: pa.Array, moments: pa.Array, ridges: pa.Array
) -> pa.Array:
    rhs = batches.to_matrix(moments)
    gram_matrices = ridge.unpack_upper_triangles(batches.to_matrix(grams), rhs.shape[1])
    return batches.from_matrix(ridge.solve(gram_matrices, rhs, ridges.to_numpy()))

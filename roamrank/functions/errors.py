"""Prediction error metrics and RMSE quality bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (exclusive upper bound, label) pairs. The first matching band applies.
RMSE_BANDS = (
    (0.8, "Excellent"),
    (1.0, "Good"),
    (1.3, "Acceptable"),
)
WORST_BAND = "Needs improvement"


def squared_error(prediction: Column) -> Column:
    """Return the squared difference between ``prediction`` and ``rating``."""
    return F.pow(prediction - F.col("rating"), 2)


def rmse(prediction: Column) -> Column:
    """Aggregate function: root mean squared error over rows with a non-null prediction."""
    return F.sqrt(F.avg(squared_error(prediction)))


def mae(prediction: Column) -> Column:
    """Aggregate function: mean absolute error over rows with a non-null prediction."""
    return F.avg(F.abs(prediction - F.col("rating")))


def rmse_band(value: Column) -> Column:
    """Return the quality band label for an RMSE, or null if the RMSE is null."""
    cases = [F.when(value < bound, label) for bound, label in RMSE_BANDS]
    return F.coalesce(*cases, F.when(value.isNotNull(), WORST_BAND))

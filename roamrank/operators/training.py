"""Trains factor models with alternating least squares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.model import FactorModel, ALSSettings
from roamrank.operators import alternation, mllib_als
from roamrank.operators.matrix import RatingMatrix

_KEYS = ("user_id", "dest_id")


class Trainer:
    """Prepares valid ratings once and fits any number of models on them.

    Use it as a context manager. Fitted models are staged, so they remain usable after it exits.
    """

    def __init__(self, train_ratings: DataFrame) -> None:
        self._rows = train_ratings.select(*_KEYS, "rating")
        self._matrix = RatingMatrix(self._rows)
        self.num_rows: int = self._matrix.summary.num_rows
        self.mean_rating: float | None = self._matrix.summary.mean_rating

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_: object) -> None:
        self._matrix.close()

    def fit(self, settings: ALSSettings = ALSSettings()) -> FactorModel:
        """Fit a model with one factor vector for each id in the training data."""
        return self.fit_all([settings])[0]

    def fit_all(self, grid: Sequence[ALSSettings]) -> list[FactorModel]:
        """Fit one model per entry of ``grid``. This is cheaper than fitting them separately."""
        models = alternation.train(
            self._matrix, [settings for settings in grid if not settings.mllib_blocks]
        )
        return [
            models.get(settings) or mllib_als.train(self._rows, settings)
            for settings in grid
        ]


def train(
    valid_ratings: DataFrame, settings: ALSSettings = ALSSettings()
) -> FactorModel:
    """Fit a single ALS model."""
    with Trainer(valid_ratings) as trainer:
        return trainer.fit(settings)


def with_row_counts(model: FactorModel, valid_ratings: DataFrame) -> FactorModel:
    """Return the model with each id's row count in ``valid_ratings`` added as ``num_rows``."""
    factors_with_counts = (
        valid_ratings.groupBy(key)
        .agg(F.count("*").alias("num_rows"))
        .join(factors, key)
        for key, factors in zip(_KEYS, (model.users, model.destinations))
    )
    return FactorModel(*factors_with_counts, model.rank)


def visit_counts(valid_ratings: DataFrame) -> DataFrame:
    """Build implicit-feedback data with each user-destination pair's row count as ``rating``."""
    return valid_ratings.groupBy(*_KEYS).agg(
        F.count("*").cast("double").alias("rating")
    )

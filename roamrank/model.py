"""The matrix factorization model and its training settings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.hashing import SEED


@dataclass(frozen=True)
class ALSSettings:
    """Hyperparameters for alternating least squares (ALS).

    ``reg_param`` is scaled by each id's number of training rows. With ``implicit``, ``rating`` is a
    visit count, and the model fits a preference of 1 with confidence ``1 + alpha * rating`` for
    observed pairs and 0 for all others (Hu, Koren and Volinsky, 2008).

    A positive ``mllib_blocks`` delegates training to MLlib with that many blocks. MLlib's default
    of 10 reproduces a plain MLlib script's model. This mode requires 32-bit ids and no hot keys.
    """

    rank: int = 10
    reg_param: float = 0.1
    max_iter: int = 10
    seed: int = SEED
    implicit: bool = False
    alpha: float = 1.0
    mllib_blocks: int = 0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.max_iter < 1 or self.reg_param <= 0 or self.alpha <= 0:
            raise ValueError(
                f"rank, max_iter, reg_param and alpha must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Latent factors whose dot product predicts a user's rating of a destination.

    ``users`` holds ``user_id, features`` and ``destinations`` holds ``dest_id, features``, with
    one row per 64-bit id and vectors of length ``rank``.
    """

    users: DataFrame
    destinations: DataFrame
    rank: int


def union_trials(trial_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's index as a ``trial`` column."""
    tagged_dfs = [
        df.select(F.lit(trial).alias("trial"), "*")
        for trial, df in enumerate(trial_dfs)
    ]
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)

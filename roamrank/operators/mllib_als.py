"""Fits a factor model with MLlib, for callers who need to reproduce an MLlib script exactly.

MLlib sends all ratings for an id to one task and supports only 32-bit ids, so it is never the
default.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.ratings import exceeds_int32
from roamrank.model import FactorModel, ALSSettings
from roamrank.sources import scratch


def train(valid_ratings: DataFrame, settings: ALSSettings) -> FactorModel:
    """Train an MLlib ALS model with ``settings.mllib_blocks`` blocks for both users and items."""
    if not valid_ratings.filter(
        exceeds_int32("user_id") | exceeds_int32("dest_id")
    ).isEmpty():
        raise ValueError(
            "MLlib takes only 32-bit ids; leave mllib_blocks at 0 for these ratings"
        )
    # MLlib truncates its lineage only if the session has a checkpoint directory.
    scratch.shared_root(valid_ratings.sparkSession)
    model = ALS(
        userCol="user_id",
        itemCol="dest_id",
        rank=settings.rank,
        regParam=settings.reg_param,
        maxIter=settings.max_iter,
        seed=settings.seed,
        implicitPrefs=settings.implicit,
        alpha=settings.alpha,
        numUserBlocks=settings.mllib_blocks,
        numItemBlocks=settings.mllib_blocks,
    ).fit(valid_ratings)
    staged_factors = [
        scratch.stage(factors.select(F.col("id").cast("bigint").alias(key), "features"))
        for key, factors in (
            ("user_id", model.userFactors),
            ("dest_id", model.itemFactors),
        )
    ]
    return FactorModel(*staged_factors, settings.rank)

"""Rating prediction and model evaluation metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions import vectors
from roamrank.functions.errors import mae, rmse, rmse_band, squared_error
from roamrank.functions.ratings import is_liked
from roamrank.model import FactorModel, union_trials
from roamrank.operators import joins, recommend, sizing
from roamrank.sources import scratch


def predict(
    model: FactorModel,
    pairs: DataFrame,
    keep_cold: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the model's unclipped ``prediction`` to rows with a ``user_id`` and a ``dest_id``.

    Rows for which the model has no vector are dropped, or get a null prediction with ``keep_cold``.
    For streaming input, ``like`` is a static table with similar ids, used to detect hot keys.
    """
    scored = pairs
    join_type = "left" if keep_cold else "inner"
    like = pairs if like is None else like
    for key, factors in (("user_id", model.users), ("dest_id", model.destinations)):
        scored = joins.lookup_join(
            scored, _select_vectors(factors, key), key, join_type, like
        )
    return scored.select(*pairs.columns, _prediction(model.rank).alias("prediction"))


def evaluate_holdout(
    model: FactorModel, holdout: DataFrame, mean_rating: float | None
) -> DataFrame:
    """Return one row with the model's RMSE, its band and the RMSE of a ``mean_rating`` baseline.

    Both RMSEs cover the ``num_scored`` rows, out of ``num_test``, that the model has vectors for.
    """
    return evaluate_holdout_trials([model], holdout, mean_rating).drop("trial")


def evaluate_holdout_trials(
    models: Sequence[FactorModel], holdout: DataFrame, mean_rating: float | None
) -> DataFrame:
    """Compute the :func:`evaluate_holdout` metrics for all models from a single join.

    ``trial`` is each model's index in ``models``.
    """
    # One dot product per rank would make the generated method too long for the JVM to compile.
    max_rank = max(model.rank for model in models)
    padded_models = [_pad_to_rank(model, max_rank) for model in models]
    users = union_trials(
        _select_vectors(model.users, "user_id") for model in padded_models
    )
    destinations = union_trials(
        _select_vectors(model.destinations, "dest_id") for model in padded_models
    )
    scored = joins.lookup_join(
        sizing.repartition_for_compute(holdout, "user_id"), users, "user_id"
    )
    scored = joins.lookup_join(scored, destinations, ["dest_id", "trial"], like=holdout)
    errors = scored.groupBy("trial").agg(
        F.count("*").alias("num_scored"),
        rmse(_prediction(max_rank)).alias("rmse"),
        rmse(F.lit(mean_rating).cast("double")).alias("mean_rmse"),
    )
    all_trials = holdout.agg(F.count("*").alias("num_test")).select(
        F.explode(F.lit(list(range(len(models))))).alias("trial"), "num_test"
    )
    metrics = all_trials.join(errors, "trial", "left").fillna(0, "num_scored")
    return metrics.withColumn("band", rmse_band(F.col("rmse")))


def mark_best(trials: DataFrame) -> DataFrame:
    """Add ``improved`` (lower RMSE than all earlier trials) and ``is_best`` to a small table."""
    preceding_window = Window.orderBy("trial").rowsBetween(
        Window.unboundedPreceding, -1
    )
    best_prior_rmse = F.coalesce(
        F.min("rmse").over(preceding_window), F.lit(float("inf"))
    )
    is_first = F.count("*").over(preceding_window) == 0
    rmse_window = Window.orderBy(F.asc_nulls_last("rmse"), "trial")
    flags = {
        "improved": F.coalesce(F.col("rmse") < best_prior_rmse, is_first),
        "is_best": F.row_number().over(rmse_window) == 1,
    }
    return trials.withColumns(flags).orderBy("trial")


def compare_with_baselines(
    model: FactorModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compare the model's errors with those of the global, destination and traveler means.

    The means are computed on ``train``. Only test rows that all four predictors can score are used.
    """
    grouped = train.groupingSets([["user_id"], ["dest_id"]], "user_id", "dest_id")
    totals = scratch.stage(
        grouped.agg(F.sum("rating").alias("total"), F.count("*").alias("rows"))
    )
    dest_totals = sizing.stage_unless_small(totals.filter(F.isnotnull("dest_id")))
    scored = predict(model, test)
    for key, table in (("dest_id", dest_totals), ("user_id", totals)):
        means = table.select(key, (F.col("total") / F.col("rows")).alias(f"{key}_mean"))
        scored = joins.lookup_join(scored, means, key, like=test)
    predictors = {
        "global_mean": dest_totals.agg(F.sum("total") / F.sum("rows")).scalar(),
        "destination_mean": F.col("dest_id_mean"),
        "traveler_mean": F.col("user_id_mean"),
        "stored_model": F.col("prediction"),
    }
    trials = [
        F.struct(
            F.lit(trial).alias("trial"),
            F.lit(name).alias("predictor"),
            F.count("*").alias("num_scored"),
            rmse(F.col(name)).alias("rmse"),
            mae(F.col(name)).alias("mae"),
        )
        for trial, name in enumerate(predictors, start=1)
    ]
    errors = scored.withColumns(predictors).agg(F.array(*trials).alias("trials"))
    metrics = errors.select(F.inline("trials")).filter(F.col("num_scored") > 0)
    return mark_best(metrics.withColumn("band", rmse_band(F.col("rmse"))))


def evaluate_by_history_length(
    model: FactorModel, valid_ratings: DataFrame
) -> DataFrame:
    """Compute coverage and RMSE for travelers bucketed by rating count, in powers of two."""
    per_traveler = (
        predict(model, valid_ratings, keep_cold=True)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("prediction").alias("scored"),
            F.sum(squared_error(F.col("prediction"))).alias("squared_error"),
        )
    )
    bucket_floor = F.expr("shiftleft(1L, length(bin(rows)) - 1)").alias("history_floor")
    metrics = per_traveler.groupBy(bucket_floor).agg(
        F.count("*").alias("num_users"),
        F.sum("rows").alias("num_ratings"),
        F.sum("scored").alias("num_scored"),
        F.sqrt(F.try_divide(F.sum("squared_error"), F.sum("scored"))).alias("rmse"),
    )
    return metrics.withColumn("band", rmse_band(F.col("rmse")))


def compute_ranking_metrics(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    n: int = recommend.DEFAULT_NUM_RECS,
) -> DataFrame:
    """Return one row with precision, recall, hit rate and NDCG at ``n`` on liked test pairs."""
    relevant = scratch.stage(
        test.filter(is_liked()).select("user_id", "dest_id").distinct()
    )
    eval_users = model.users.join(
        relevant.groupBy("user_id").agg(F.count("*").alias("num_relevant")), "user_id"
    )
    user_hits = (
        recommend.top_scores(replace(model, users=eval_users), n, seen=train)
        .join(relevant, ["user_id", "dest_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("hits"),
            F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"),
        )
    )
    hits = F.zeroifnull("hits")
    dcg = F.zeroifnull("gain")
    return eval_users.join(user_hits, "user_id", "left").agg(
        F.count("*").alias("num_users"),
        F.avg(hits / n).alias(f"precision_at_{n}"),
        F.avg(hits / F.col("num_relevant")).alias(f"recall_at_{n}"),
        F.avg((hits > 0).cast("double")).alias("hit_rate"),
        F.avg(dcg / _ideal_dcg(F.col("num_relevant"), n)).alias(f"ndcg_at_{n}"),
    )


def compute_exposure(
    model: FactorModel,
    ratings: DataFrame,
    destinations: DataFrame,
    n: int = recommend.DEFAULT_NUM_RECS,
) -> DataFrame:
    """Count the unfiltered top-``n`` lists that contain each destination in the model.

    Also counts how often it ranks first and how often the traveler has already rated it.
    """
    rated = (
        ratings.select("user_id", "dest_id").distinct().withColumn("rated", F.lit(True))
    )
    counts = (
        recommend.top_scores(model, n)
        .join(rated, ["user_id", "dest_id"], "left")
        .groupBy("dest_id")
        .agg(
            F.count("*").alias("num_lists"),
            F.count_if(F.col("rank") == 1).alias("num_first"),
            F.count("rated").alias("num_already_rated"),
        )
    )
    catalog_flags = destinations.select("dest_id", F.lit(True).alias("in_catalog"))
    model_destinations = model.destinations.select("dest_id").join(
        catalog_flags, "dest_id", "left"
    )
    return model_destinations.join(counts, "dest_id", "left").fillna(False).fillna(0)


def _pad_to_rank(model: FactorModel, rank: int) -> FactorModel:
    """Zero-pad the model's vectors to ``rank``, leaving its predictions unchanged."""
    if rank == model.rank:
        return model
    features = F.concat(
        "features", F.array_repeat(F.lit(0).cast("float"), rank - model.rank)
    )
    padded = [
        factors.withColumn("features", features)
        for factors in (model.users, model.destinations)
    ]
    return FactorModel(*padded, rank)


def _select_vectors(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(key, F.col("features").alias(f"{key}_vector"))


def _prediction(rank: int) -> Column:
    return vectors.dot("user_id_vector", "dest_id_vector", rank)


def _ideal_dcg(num_relevant: Column, n: int) -> Column:
    cumulative_gains = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1))
    )
    return F.element_at(
        F.lit(cumulative_gains), F.least(num_relevant, F.lit(n)).cast("int")
    )

"""Hyperparameter tuning and model selection on holdout ratings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roamrank import parallel
from roamrank.model import FactorModel, ALSSettings
from roamrank.operators import evaluation, sizing, splits
from roamrank.operators.training import Trainer
from roamrank.sources import scratch

# Rank and regularization combinations for the grid search, in trial order.
DEFAULT_GRID = (
    ALSSettings(rank=5, reg_param=0.01),
    ALSSettings(rank=5, reg_param=0.1),
    ALSSettings(rank=10, reg_param=0.01),
    ALSSettings(rank=10, reg_param=0.1),
    ALSSettings(rank=15, reg_param=0.05),
    ALSSettings(rank=15, reg_param=0.1),
)

# Columns of the trials table used to compare hyperparameters.
TRIAL_SUMMARY = (
    "trial",
    "model_rank",
    "reg_param",
    "max_iter",
    "num_scored",
    "rmse",
    "improved",
    "is_best",
)

_TRIALS_SCHEMA = (
    "trial int, model_rank int, reg_param double, max_iter int, num_train bigint, "
    "num_test bigint, num_scored bigint, rmse double, mean_rmse double, band string"
)


@dataclass(frozen=True)
class Trial:
    """A fitted model and its :func:`~roamrank.operators.evaluation.evaluate_holdout` metrics."""

    settings: ALSSettings
    model: FactorModel
    num_train: int
    mean_rating: float | None
    error: Row

    @property
    def loss(self) -> float:
        """The holdout RMSE, or infinity if no row could be scored."""
        return math.inf if self.error.rmse is None else self.error.rmse


@dataclass(frozen=True)
class Selection:
    """Grid search trials and the model selected by comparing them with the default."""

    trials: list[Trial]
    default: Trial

    @property
    def kept(self) -> Trial:
        """The best trial if it is strictly better than the default, otherwise the default."""
        return best([self.default, *self.trials])

    @property
    def label(self) -> str:
        """The selected model's label: ``default`` or ``tuned``."""
        return "default" if self.kept is self.default else "tuned"


def run_trials(
    train: DataFrame, holdout: DataFrame, grid: Sequence[ALSSettings] = DEFAULT_GRID
) -> list[Trial]:
    """Fit and evaluate each entry of ``grid``. Duplicate settings share a single fit and trial."""
    unique_settings = list(dict.fromkeys(grid))
    with Trainer(train) as trainer:
        models = trainer.fit_all(unique_settings)
    metrics = evaluation.evaluate_holdout_trials(
        models, holdout, trainer.mean_rating
    ).orderBy("trial")
    trials_by_settings = {
        settings: Trial(settings, model, trainer.num_rows, trainer.mean_rating, row)
        for settings, model, row in zip(
            unique_settings, models, metrics.drop("trial").take(len(models))
        )
    }
    return [trials_by_settings[settings] for settings in grid]


def run_trial(
    train: DataFrame, holdout: DataFrame, settings: ALSSettings = ALSSettings()
) -> Trial:
    """Fit and evaluate one model."""
    return run_trials(train, holdout, [settings])[0]


def best(trials: Sequence[Trial]) -> Trial:
    """Return the first trial with the lowest loss. Its model is not refitted."""
    return min(trials, key=lambda trial: trial.loss)


def select_model(
    train: DataFrame,
    holdout: DataFrame,
    grid: Sequence[ALSSettings] = DEFAULT_GRID,
    default_settings: ALSSettings = ALSSettings(),
) -> Selection:
    """Fit and evaluate the default settings and the grid on the same train/holdout split."""
    default_trial, *trials = run_trials(train, holdout, [default_settings, *grid])
    return Selection(trials, default_trial)


def cross_validate(
    valid_ratings: DataFrame, settings: ALSSettings = ALSSettings(), num_folds: int = 5
) -> list[Trial]:
    """Run k-fold cross-validation with hash-based folds and return one trial per fold."""
    fold = splits.fold_number(num_folds).alias("fold")
    staged = scratch.stage(valid_ratings.select("user_id", "dest_id", "rating", fold))

    def run_fold(holdout_fold: int) -> Trial:
        is_holdout = F.col("fold") == holdout_fold
        return run_trial(
            staged.filter(~is_holdout), staged.filter(is_holdout), settings
        )

    return parallel.map_concurrently(
        valid_ratings.sparkSession,
        run_fold,
        range(num_folds),
        _max_concurrent_fits(staged),
    )


def compare_splits(
    valid_ratings: DataFrame,
    methods: Mapping[str, splits.Split],
    settings: ALSSettings = ALSSettings(),
) -> DataFrame:
    """Evaluate the same settings on each split and return one row of metrics per ``method``."""
    spark = valid_ratings.sparkSession

    def run_split(split: splits.Split) -> Trial:
        return run_trial(*split(valid_ratings), settings)

    trials = parallel.map_concurrently(
        spark, run_split, methods.values(), _max_concurrent_fits(valid_ratings)
    )
    method = F.element_at(F.lit(list(methods)), F.col("trial")).alias("method")
    metric_cols = ("num_train", "num_test", "num_scored", "rmse", "mean_rmse", "band")
    return trials_table(spark, trials).select(method, *metric_cols)


def trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row of settings and metrics per trial, numbered from 1, with the best flagged."""
    rows = [
        {
            "trial": trial_number,
            "model_rank": trial.settings.rank,
            "reg_param": trial.settings.reg_param,
            "max_iter": trial.settings.max_iter,
            "num_train": trial.num_train,
            **trial.error.asDict(),
        }
        for trial_number, trial in enumerate(trials, start=1)
    ]
    return evaluation.mark_best(
        spark.createDataFrame(pa.Table.from_pylist(rows), _TRIALS_SCHEMA)
    )


def summarize(overview: DataFrame, selection: Selection) -> DataFrame:
    """Combine a one-row overview's counts with the selected model's settings and metrics."""
    selected = selection.kept
    return overview.select(
        "num_ratings",
        "num_users",
        "num_destinations",
        F.lit(selected.error.num_scored).cast("bigint").alias("num_scored"),
        F.lit(selection.label).alias("selected"),
        F.lit(selected.settings.rank).alias("model_rank"),
        F.lit(selected.settings.reg_param).cast("double").alias("reg_param"),
        F.lit(selected.error.rmse).cast("double").alias("rmse"),
        F.lit(selection.default.error.rmse).cast("double").alias("default_rmse"),
    )


def _max_concurrent_fits(ratings: DataFrame) -> int | None:
    """Return 1 if a single fit on ``ratings`` saturates the cluster, otherwise None (no limit)."""
    spark = ratings.sparkSession
    saturates_cluster = (
        sizing.task_count(spark, ratings.count())
        > spark.sparkContext.defaultParallelism
    )
    return 1 if saturates_cluster else None

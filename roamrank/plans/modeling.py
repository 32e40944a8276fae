"""Jobs that train, tune and update models.

Unless noted otherwise, jobs use the valid ratings with a hash-based 80/20 train/test split.
Test rows with a cold-start id are counted but cannot be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import report
from roamrank.model import ALSSettings
from roamrank.operators import (
    biases,
    evaluation,
    joins,
    least_squares,
    profile,
    recommend,
    refresh,
    splits,
    training,
    tuning,
)
from roamrank.operators.matrix import union_sides
from roamrank.sources import files, model_store, scratch
from roamrank.sources.exports import export_table
from roamrank.sources.outputs import output_path, output_root
from roamrank.sources.tables import Tables

# Hyperparameters to use when tuning is skipped.
BEST_KNOWN_SETTINGS = ALSSettings(rank=5, reg_param=0.1)

# Visits carry less information than ratings, so the implicit model needs far more regularization.
IMPLICIT_SETTINGS = ALSSettings(rank=10, reg_param=1.5, implicit=True, alpha=10.0)


def train_factor_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the default model, save it as ``model`` and return the reloaded factor vectors.

    The default has rank 10, regularization 0.1 and 10 iterations. Scoring jobs take the saved
    directory as their ``model_dir``.

    Returns one row per traveler and per destination in the training set: ``side, id, num_rows,
    features``.
    """
    model_dir = output_path(spark, out_dir, "model")
    train, _ = _load_train_test(spark, data_dir)
    settings = ALSSettings()
    model = training.with_row_counts(training.train(train, settings), train)
    model_store.save_model(model, settings, model_dir)
    saved_model, _ = model_store.load_model(spark, model_dir)
    return union_sides(saved_model.users, saved_model.destinations)


def predict_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default model and predict the held-out ratings.

    Predictions are not clipped to the rating scale. The first 15, ordered by ids, are also logged.

    Returns one row per test row that can be scored: ``user_id, dest_id, rating, prediction``.
    """
    train, test = _load_train_test(spark, data_dir)
    predictions = evaluation.predict(training.train(train), test)
    sorted_predictions = predictions.orderBy("user_id", "dest_id", "rating")
    report.log_table("Predicted and actual ratings", sorted_predictions, max_rows=15)
    return predictions


def evaluate_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade the default model's test RMSE, alongside that of a constant baseline.

    The baseline predicts the mean training rating. The band is Excellent below 0.8, Good below 1.0,
    Acceptable below 1.3 and otherwise Needs improvement.

    Returns one row: ``num_test, num_scored, rmse, mean_rmse, band``.
    """
    trial = tuning.run_trial(*_load_train_test(spark, data_dir))
    metric_cols = ("num_test", "num_scored", "rmse", "mean_rmse", "band")
    return tuning.trials_table(spark, [trial]).select(*metric_cols)


def grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare six hyperparameter settings on one holdout and save the best model as ``model``.

    The model is saved without refitting. ``improved`` marks each trial that outperformed all
    earlier ones, and ``is_best`` marks the best trial, with ties going to the earliest.

    Returns one row per trial: ``trial, model_rank, reg_param, max_iter, num_scored, rmse, improved,
    is_best``.
    """
    trials = tuning.run_trials(*_load_train_test(spark, data_dir))
    best_trial = tuning.best(trials)
    model_dir = output_path(spark, out_dir, "model")
    model_store.save_model(best_trial.model, best_trial.settings, model_dir)
    return tuning.trials_table(spark, trials).select(*tuning.TRIAL_SUMMARY)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the default or the best tuned model and summarize the run in one row.

    A tuned model must be strictly better to replace the default. The counts cover all ratings,
    including invalid ones. Every trial's RMSE is logged.

    Returns one row: ``num_ratings, num_users, num_destinations, num_scored, selected, model_rank,
    reg_param, rmse, default_rmse``.
    """
    selection = tuning.select_model(*_load_train_test(spark, data_dir))
    trials = tuning.trials_table(spark, selection.trials)
    report.log_table("Trials", trials.select(*tuning.TRIAL_SUMMARY))
    return tuning.summarize(
        profile.overview(Tables(spark, data_dir)["ratings"]), selection
    )


def tune_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters on a validation set and evaluate the best model on a separate test set.

    The split is 60/20/20. Tuning and evaluating on the same rows would underestimate the error.

    Returns one row: ``num_train, num_validation, num_test, model_rank, reg_param, validation_rmse,
    test_rmse, mean_rmse``.
    """
    train, validation, test = splits.by_hash(
        _load_valid_ratings(spark, data_dir), (0.6, 0.2, 0.2)
    )
    trials = tuning.run_trials(train, validation)
    trials_df = tuning.trials_table(spark, trials)
    report.log_table(
        "Trials on the validation set", trials_df.select(*tuning.TRIAL_SUMMARY)
    )
    best_trial = tuning.best(trials)
    return evaluation.evaluate_holdout(
        best_trial.model, test, best_trial.mean_rating
    ).select(
        F.lit(best_trial.num_train).cast("bigint").alias("num_train"),
        F.lit(best_trial.error.num_scored).cast("bigint").alias("num_validation"),
        F.col("num_scored").alias("num_test"),
        F.lit(best_trial.settings.rank).alias("model_rank"),
        F.lit(best_trial.settings.reg_param).alias("reg_param"),
        F.lit(best_trial.error.rmse).cast("double").alias("validation_rmse"),
        F.col("rmse").alias("test_rmse"),
        "mean_rmse",
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the default model to measure variance across splits.

    Each fifth of the pairs is held out once. Treat a difference between two settings as noise if it
    is smaller than the variation between folds.

    Returns one row per fold: ``fold, num_test, num_scored, rmse, mean_rmse``.
    """
    folds = tuning.trials_table(
        spark, tuning.cross_validate(_load_valid_ratings(spark, data_dir))
    )
    fold = (F.col("trial") - 1).alias("fold")
    return folds.select(fold, "num_test", "num_scored", "rmse", "mean_rmse")


def compare_split_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default model's RMSE across hash-based, random and leave-last-out splits.

    A random split leaks duplicate pairs between train and test, which underestimates the error.
    Holding out each traveler's latest destination is closest to production use.

    Returns one row per method: ``method, num_train, num_test, num_scored, rmse, mean_rmse, band``.
    """
    return tuning.compare_splits(
        Tables(spark, data_dir).valid_ratings(), splits.METHODS
    )


def train_and_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the best known settings and recommend five unseen destinations per traveler.

    A pair counts as seen if it appears in any rating, even a held-out or invalid one. The model's
    test error is logged.

    Returns one row per recommendation: ``user_id, rank, dest_id, predicted_rating``.
    """
    trial = tuning.run_trial(*_load_train_test(spark, data_dir), BEST_KNOWN_SETTINGS)
    report.log_metrics("Held-out error", **trial.error.asDict())
    seen = Tables(spark, data_dir)["ratings"]
    return recommend.format_scores(recommend.top_scores(trial.model, seen=seen))


def implicit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an implicit-feedback model on visit counts and recommend five destinations per traveler.

    Each training row counts as a visit, and more visits give higher confidence. Pairs in the
    training set are excluded. Scores are for ranking only and are not predicted ratings.

    Returns one row per recommendation: ``user_id, rank, dest_id, score``.
    """
    train, _ = _load_train_test(spark, data_dir)
    visits = scratch.stage(training.visit_counts(train))
    return recommend.top_scores(training.train(visits, IMPLICIT_SETTINGS), seen=visits)


def bias_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model of destination and traveler biases on all valid ratings.

    A raw mean favors destinations visited by travelers who tend to rate high. ``adjusted_rating``
    is the global mean plus the id's bias, after ten alternating iterations.

    Returns one row per traveler and per destination: ``side, id, num_rows, adjusted_rating``.
    """
    return biases.compute_adjusted_ratings(_load_valid_ratings(spark, data_dir))


def fold_in_new_travelers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit factor vectors for travelers missing from the stored model, without retraining it.

    Each vector is a least-squares fit to the traveler's valid ratings, with the destination factors
    held fixed. Writes ``user_factors`` with the unchanged stored vectors plus the new ones.

    Returns one row per element of a new vector: ``user_id, factor, value``.
    """
    model = Tables(spark, data_dir).stored_model(model_dir)
    ratings = _load_valid_ratings(spark, data_dir)
    new_user_ratings = joins.lookup_join(
        ratings, model.users.select("user_id"), "user_id", "anti"
    )
    new_factors = scratch.stage(
        least_squares.fold_in(
            new_user_ratings,
            model.destinations,
            ALSSettings(rank=model.rank),
            like=ratings,
        )
    )
    all_factors = model.users.union(
        new_factors.select("user_id", F.col("features").cast("array<float>"))
    )
    export_table(all_factors, output_path(spark, out_dir, "user_factors"))
    return new_factors.select(
        "user_id", F.posexplode("features").alias("factor", "value")
    )


def refresh_stored_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain the stored model on all valid ratings and return the loss per iteration.

    Saves the result as ``model``. If interrupted, rerunning with the same ``out_dir`` resumes from
    the last completed iteration.

    Training warm-starts from the stored destination factors, so it is deterministic and excludes
    ratings of other destinations. The loss includes the regularization term and never increases.

    Returns one row per iteration: ``round_no, num_rows, loss, rmse``.
    """
    root = output_root(spark, out_dir)
    model = Tables(spark, data_dir).stored_model(model_dir)
    loss_history = refresh.refresh(
        _load_valid_ratings(spark, data_dir),
        model.destinations,
        ALSSettings(rank=model.rank),
        state_dir=files.join(root, "iterations"),
        model_dir=files.join(root, "model"),
    )
    return loss_history.withColumnRenamed("iteration", "round_no")


def _load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Tables(spark, data_dir).valid_ratings().select("user_id", "dest_id", "rating")
    )


def _load_train_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return splits.by_hash(_load_valid_ratings(spark, data_dir))

"""Tests for model training, hyperparameter tuning and model refresh."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import Row
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions.ratings import exceeds_int32
from roamrank.model import ALSSettings
from roamrank.operators import (
    alternation,
    evaluation,
    refresh,
    splits,
    synthetic,
    training,
    tuning,
)
from roamrank.plans import batch_run, modeling
from roamrank.sources import csv_files
from roamrank.sources.tables import Tables
from tests import brute_force
from tests.comparison import assert_same_rows, rows_of, sides_of, load_valid_ratings
from tests.conftest import LARGE_DATA_CONF

FAST_SETTINGS = ALSSettings(rank=3, max_iter=2)

STRATEGY_CONFIGS = {
    "mllib": {},
    "narrow": {limits.TASK_ROWS.key: "100"},
    "wide": {limits.BROADCAST_ROWS.key: "5"},
}


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("route", STRATEGY_CONFIGS)
def test_all_strategies_minimize_same_objective(
    spark, odd_dir, configure, route, implicit
):
    configure(STRATEGY_CONFIGS[route])
    ratings = load_valid_ratings(spark, odd_dir)
    settings = replace(FAST_SETTINGS, implicit=implicit, alpha=2.0)
    if route == "mllib":
        ratings = ratings.filter(~exceeds_int32("user_id") & ~exceeds_int32("dest_id"))
        settings = replace(settings, mllib_blocks=2)
    ratings = training.visit_counts(ratings) if implicit else ratings
    user_factors, dest_factors = sides_of(training.train(ratings, settings))

    rows = rows_of(ratings)
    assert (set(user_factors), set(dest_factors)) == (
        {row[0] for row in rows},
        {row[1] for row in rows},
    )
    if route == "mllib":
        last_fitted_factors, fixed_factors = user_factors, dest_factors
    else:
        last_fitted_factors, fixed_factors, rows = (
            dest_factors,
            user_factors,
            brute_force.swap_sides(rows),
        )
    if implicit:
        expected = brute_force.fit_side_implicit(
            rows, fixed_factors, FAST_SETTINGS.reg_param, alpha=2.0
        )
    else:
        expected = brute_force.fit_side(rows, fixed_factors, FAST_SETTINGS.reg_param)
    assert all(
        np.allclose(last_fitted_factors[key], expected[key], atol=1e-4)
        for key in expected
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_large_data_config_produces_same_model(spark, planted_dir, configure, implicit):
    ratings = load_valid_ratings(spark, planted_dir)
    settings = replace(FAST_SETTINGS, implicit=implicit)
    baseline_model = training.train(ratings, settings)
    configure(LARGE_DATA_CONF)
    large_data_model = training.train(ratings, settings)
    assert_same_rows(large_data_model.users, baseline_model.users, tolerance=1e-6)
    assert_same_rows(
        large_data_model.destinations, baseline_model.destinations, tolerance=1e-6
    )


def test_wide_strategy_shares_passes_across_trials_without_shuffling_ratings(
    spark, odd_dir, configure, written_plans
):
    configure(STRATEGY_CONFIGS["wide"])
    with training.Trainer(load_valid_ratings(spark, odd_dir)) as trainer:
        trainer.fit_all([replace(FAST_SETTINGS, rank=rank) for rank in (2, 3, 4)])
    cogroup_plans = [plan for plan in written_plans if "FlatMapCoGroupsInArrow" in plan]
    assert len(cogroup_plans) == 2 * FAST_SETTINGS.max_iter + 1
    for plan in cogroup_plans:
        plan_above_scan = plan[
            plan.index("FlatMapCoGroups") : plan.index("InMemoryTableScan")
        ]
        assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize("route", ["narrow", "wide"])
def test_model_is_independent_of_partitioning_and_other_trials(
    spark, odd_dir, configure, route
):
    configure(STRATEGY_CONFIGS[route])
    ratings = load_valid_ratings(spark, odd_dir)
    standalone_model = training.train(ratings, FAST_SETTINGS)
    with training.Trainer(
        ratings.repartition(7).sortWithinPartitions("rating")
    ) as trainer:
        grid = [
            replace(FAST_SETTINGS, rank=2),
            replace(FAST_SETTINGS, max_iter=1),
            FAST_SETTINGS,
            replace(FAST_SETTINGS, seed=1),
        ]
        *_, grid_model, reseeded_model = trainer.fit_all(grid)
    assert_same_rows(grid_model.users, standalone_model.users, tolerance=1e-5)
    assert_same_rows(
        grid_model.destinations, standalone_model.destinations, tolerance=1e-5
    )
    with pytest.raises(AssertionError):
        assert_same_rows(reseeded_model.users, standalone_model.users, tolerance=1e-5)


def test_batch_run_matches_mllib_for_int32_ids(spark, tmp_path):
    destinations, tags = synthetic.generate_catalog(spark, 35)
    ratings = synthetic.generate_ratings(
        spark.range(60).toDF("user_id"), destinations, tags
    )
    single_partition_df = ratings.coalesce(1)
    ratings_path, catalog_path = csv_files.write_inputs(
        single_partition_df, destinations, str(tmp_path)
    )
    csv_df = spark.read.csv(ratings_path, header=True, inferSchema=True)
    train_df, test_df = csv_df.randomSplit([0.8, 0.2], 42)
    model = ALS(rank=3, maxIter=2, seed=42, userCol="userId", itemCol="destId").fit(
        train_df
    )
    expected = RegressionEvaluator(labelCol="rating").evaluate(
        model.transform(test_df).dropna()
    )

    settings = replace(FAST_SETTINGS, mllib_blocks=10)
    options = batch_run.RunOptions(
        split=splits.at_random, default=settings, grid=[settings]
    )
    selected_trial = batch_run.run_batch(
        spark, ratings_path, catalog_path, options=options
    ).selection.kept

    assert (selected_trial.num_train, selected_trial.error.num_test) == (
        train_df.count(),
        test_df.count(),
    )
    assert selected_trial.error.rmse == pytest.approx(expected, rel=1e-5)


def test_mllib_rejects_ids_exceeding_int32(spark, odd_dir):
    with pytest.raises(ValueError, match="32-bit"):
        training.train(
            load_valid_ratings(spark, odd_dir), replace(FAST_SETTINGS, mllib_blocks=10)
        )


def test_settings_are_validated():
    with pytest.raises(ValueError, match="must be positive"):
        ALSSettings(reg_param=0)


def test_rmse_matches_mllib_evaluator(spark, small_dir):
    model = Tables(spark, small_dir).stored_model()
    ratings = load_valid_ratings(spark, small_dir)
    expected = RegressionEvaluator(labelCol="rating").evaluate(
        evaluation.predict(model, ratings)
    )
    assert evaluation.evaluate_holdout(
        model, ratings, 3.0
    ).first().rmse == pytest.approx(expected)


def test_mark_best_breaks_ties_by_earliest_trial(spark):
    rmse_values = [None, 1.3, 0.8, 1.25, None, 0.75, 0.75]
    trials = spark.createDataFrame(
        list(enumerate(rmse_values, start=1)), "trial int, rmse double"
    )
    marked_trials = evaluation.mark_best(trials).collect()
    assert [row.trial for row in marked_trials if row.improved] == [1, 2, 3, 6]
    assert [row.trial for row in marked_trials if row.is_best] == [6]


@pytest.mark.parametrize(
    ("default_error", "label", "kept"), [(1.0, "tuned", 2), (0.7, "default", 9)]
)
def test_tuned_model_is_selected_only_if_strictly_better_than_default(
    default_error, label, kept
):
    def make_trial(rank, rmse):
        return tuning.Trial(ALSSettings(rank=rank), None, 0, None, Row(rmse=rmse))

    trials = [make_trial(1, None), make_trial(2, 0.7), make_trial(3, 0.7)]
    selection = tuning.Selection(trials, default=make_trial(9, default_error))
    assert (selection.label, selection.kept.settings.rank) == (label, kept)


def test_batched_evaluation_returns_metrics_per_model(spark, odd_dir, either_route):
    ratings = load_valid_ratings(spark, odd_dir)
    stored_model = Tables(spark, odd_dir).stored_model()
    models = [
        stored_model,
        training.train(ratings.filter("user_id > 9 AND dest_id > 5"), FAST_SETTINGS),
    ]

    metrics = evaluation.evaluate_holdout_trials(models, ratings, 3.0).select(
        "trial", "num_scored", "rmse"
    )

    holdout_rows, expected = rows_of(ratings), []
    for trial, (user_factors, dest_factors) in enumerate(map(sides_of, models)):
        scored_rows = [
            row
            for row in holdout_rows
            if row[0] in user_factors and row[1] in dest_factors
        ]
        expected.append(
            (
                trial,
                len(scored_rows),
                brute_force.rmse(scored_rows, user_factors, dest_factors),
            )
        )
    assert_same_rows(metrics, expected)


def test_trained_recommendations_exclude_all_seen_pairs(spark, odd_dir, odd_tables):
    seen = {row[:2] for row in odd_tables["ratings"]}
    train_df, _ = splits.by_hash(load_valid_ratings(spark, odd_dir))
    recommendations = brute_force.top_lists(
        *sides_of(training.train(train_df, modeling.BEST_KNOWN_SETTINGS)), seen=seen
    )
    expected = [(*row[:3], round(row[3], 2)) for row in recommendations]
    assert_same_rows(modeling.train_and_recommend_unseen(spark, odd_dir), expected)


def test_refresh_resumes_after_failure_and_restarts_when_ratings_change(
    spark, odd_dir, tmp_path, monkeypatch
):
    ratings = load_valid_ratings(spark, odd_dir)
    initial_factors = Tables(spark, odd_dir)["dest_factors"]
    iterate, calls = alternation.iterate, []

    def fail_on_third_call(*args):
        calls.append(1)
        if len(calls) == 3:
            raise InterruptedError
        return iterate(*args)

    def refresh_and_verify(input_df):
        dirs = str(tmp_path / "state"), str(tmp_path / "model")
        result = refresh.refresh(
            input_df, initial_factors, ALSSettings(rank=8, max_iter=3), *dirs
        )
        dest_factors = brute_force.as_vectors(rows_of(initial_factors))
        assert_same_rows(
            result,
            brute_force.refresh(rows_of(input_df), dest_factors, iterations=3)[0],
        )

    monkeypatch.setattr(alternation, "iterate", fail_on_third_call)
    with pytest.raises(InterruptedError):
        refresh_and_verify(ratings)
    refresh_and_verify(ratings.repartition(3))
    assert len(calls) == 4
    refresh_and_verify(ratings.filter(F.col("rating") > 2))
    assert len(calls) == 7

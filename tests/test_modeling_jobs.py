"""Check the row counts of training jobs and their accuracy on held-out ratings."""

from collections import Counter

import numpy as np
import pytest

from roamrank.functions.ratings import exceeds_int32
from roamrank.model import ALSSettings
from roamrank.operators import splits, tuning
from roamrank.plans import modeling, splitting
from roamrank.sources import model_store
from roamrank.sources.tables import Tables
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    rows_of,
    run_sql,
    sides_of,
    load_valid_ratings,
)


@pytest.fixture(scope="module", params=["small_dir", "planted_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def filter_by_bucket_range(ratings, *bounds):
    return [row for row in ratings if brute_force.bucket(*row[:2]) in range(*bounds)]


def drop_cold_start_rows(rows, train):
    user_ids = {row[0] for row in train}
    dest_ids = {row[1] for row in train}
    return [row for row in rows if row[0] in user_ids and row[1] in dest_ids]


def mean_baseline_rmse(rows, train):
    mean = np.mean([row[2] for row in train])
    return np.sqrt(
        np.mean([(row[2] - mean) ** 2 for row in drop_cold_start_rows(rows, train)])
    )


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    return rows_of(load_valid_ratings(spark, data_dir))


@pytest.fixture(scope="module")
def train(ratings):
    return filter_by_bucket_range(ratings, 8_000)


@pytest.fixture(scope="module")
def test(ratings):
    return filter_by_bucket_range(ratings, 8_000, 10_000)


def test_three_way_split_is_disjoint_and_complete(spark, data_dir, ratings):
    split_dfs = splits.by_hash(
        load_valid_ratings(spark, data_dir).repartition(5), (3, 1, 1)
    )
    for split_df, bounds in zip(
        split_dfs, [(0, 6_000), (6_000, 8_000), (8_000, 10_000)]
    ):
        assert rows_of(split_df) == filter_by_bucket_range(ratings, *bounds)


def test_train_factor_model(spark, data_dir, train, test):
    rows = rows_of(modeling.train_factor_model(spark, data_dir))
    factors = []
    for column, side in enumerate(["user", "destination"]):
        factor_rows = [row[1:] for row in rows if row[0] == side]
        assert {key: count for key, count, _ in factor_rows} == Counter(
            row[column] for row in train
        )
        factors.append({key: np.array(features) for key, _, features in factor_rows})
    assert {len(row[3]) for row in rows} == {10}
    assert brute_force.rmse(test, *factors) <= 0.85 * mean_baseline_rmse(test, train)


def test_evaluation_metrics_match_predictions(spark, data_dir, train, test, caplog):
    predictions = rows_of(modeling.predict_test_ratings(spark, data_dir))
    assert [row[:3] for row in predictions] == drop_cold_start_rows(test, train)
    assert "(first 15 rows)" in caplog.text

    rmse = np.sqrt(
        np.mean([(rating - prediction) ** 2 for *_, rating, prediction in predictions])
    )
    assert rmse <= 0.85 * mean_baseline_rmse(test, train)
    expected = (
        len(test),
        len(predictions),
        rmse,
        mean_baseline_rmse(test, train),
        "Excellent",
    )
    assert_same_rows(modeling.evaluate_default_model(spark, data_dir), [expected], 1e-6)


def test_grid_search_saves_best_model(spark, data_dir, train, test, tmp_path, caplog):
    trials = modeling.grid_search(spark, data_dir, str(tmp_path)).collect()
    trial_settings = [
        ALSSettings(row.model_rank, row.reg_param, row.max_iter) for row in trials
    ]
    assert trial_settings == list(tuning.DEFAULT_GRID)
    (best_trial,) = [row for row in trials if row.is_best]
    assert (
        best_trial.rmse
        == min(row.rmse for row in trials)
        <= 0.85 * mean_baseline_rmse(test, train)
    )

    model, settings = model_store.load_model(spark, str(tmp_path / "model"))
    assert settings == trial_settings[best_trial.trial - 1]
    assert brute_force.rmse(test, *sides_of(model)) == pytest.approx(best_trial.rmse)

    summary = modeling.run_summary(spark, data_dir).first()
    assert (
        summary.num_scored
        == best_trial.num_scored
        == len(drop_cold_start_rows(test, train))
    )
    assert (summary.rmse, summary.default_rmse) == pytest.approx(
        (best_trial.rmse, trials[3].rmse)
    )
    assert (summary.model_rank, summary.reg_param) == (
        settings.rank,
        settings.reg_param,
    )
    assert "Trials" in caplog.text


def test_tune_with_validation(spark, data_dir, ratings, test):
    train = filter_by_bucket_range(ratings, 6_000)
    validation = filter_by_bucket_range(ratings, 6_000, 8_000)
    row = modeling.tune_with_validation(spark, data_dir).first()
    assert row[:3] == (
        len(train),
        len(drop_cold_start_rows(validation, train)),
        len(drop_cold_start_rows(test, train)),
    )
    assert (
        row.test_rmse < row.mean_rmse == pytest.approx(mean_baseline_rmse(test, train))
    )


def test_cross_validate_model(spark, data_dir, ratings):
    folds = modeling.cross_validate_model(spark, data_dir).collect()
    assert [row.fold for row in folds] == [0, 1, 2, 3, 4]
    for row in folds:
        start = 2_000 * row.fold
        end = 2_000 * (row.fold + 1)
        test = filter_by_bucket_range(ratings, start, end)
        train = filter_by_bucket_range(ratings, start) + filter_by_bucket_range(
            ratings, end, 10_000
        )
        assert (row.num_test, row.num_scored) == (
            len(test),
            len(drop_cold_start_rows(test, train)),
        )
        assert (
            row.rmse / 0.85
            <= row.mean_rmse
            == pytest.approx(mean_baseline_rmse(test, train))
        )


def test_compare_split_methods(spark, data_dir, ratings, train, test):
    results = {
        row.method: row
        for row in modeling.compare_split_methods(spark, data_dir).collect()
    }
    labeled_rows = rows_of(run_sql(splitting.LATEST_RATING_HOLDOUT_SQL, data_dir))
    latest_split = [
        [row[:3] for row in labeled_rows if row[3] == label]
        for label in ("train", "test")
    ]
    random_split = map(
        rows_of, splits.at_random(Tables(spark, data_dir).valid_ratings())
    )
    splits_by_method = {
        "hash": (train, test),
        "random": random_split,
        "latest": latest_split,
    }

    assert results.keys() == splits_by_method.keys()
    for method, (train_rows, test_rows) in splits_by_method.items():
        row = results[method]
        assert row[1:4] == (
            len(train_rows),
            len(test_rows),
            len(drop_cold_start_rows(test_rows, train_rows)),
        )
        assert row.num_train + row.num_test == len(ratings)
        assert (
            row.rmse
            < row.mean_rmse
            == pytest.approx(mean_baseline_rmse(test_rows, train_rows))
        )


def test_model_rmse_is_comparable_to_mllib(spark, data_dir):
    ratings_df = load_valid_ratings(spark, data_dir).filter(
        ~exceeds_int32("user_id") & ~exceeds_int32("dest_id")
    )
    custom_trial, mllib_trial = tuning.run_trials(
        *splits.by_hash(ratings_df), [ALSSettings(), ALSSettings(mllib_blocks=1)]
    )
    assert custom_trial.error.rmse <= 1.02 * mllib_trial.error.rmse


def test_implicit_recommendations_outperform_popularity_baseline(
    spark, data_dir, train, test
):
    seen = {row[:2] for row in train}
    top_dest_id, *other_dest_ids = [
        dest_id for dest_id, _ in Counter(row[1] for row in train).most_common()
    ]
    baseline_pairs = {
        (user_id, dest_id)
        for user_id in {user_id for user_id, _ in seen}
        for dest_id in [
            candidate
            for candidate in (top_dest_id, *other_dest_ids)
            if (user_id, candidate) not in seen
        ][:5]
    }
    rows = rows_of(modeling.implicit_recommendations(spark, data_dir))
    recommended_pairs = {(user_id, dest_id) for user_id, _, dest_id, _ in rows}
    held_out_pairs = {row[:2] for row in test if row[1] != top_dest_id}
    assert (
        len(recommended_pairs) == len(baseline_pairs) and not recommended_pairs & seen
    )
    assert len(recommended_pairs & held_out_pairs) > 1.3 * len(
        baseline_pairs & held_out_pairs
    )

"""Tests that approximate and randomized jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from roamrank.operators import catalog, segments, sketches
from roamrank.plans import exploration, model_quality, splitting, tastes
from roamrank.plans import sql_parts as sql
from roamrank.sources.tables import Tables
from tests import brute_force
from tests.comparison import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_dataset_overview(spark, data_dir):
    statement = """
        SELECT count(*), count(DISTINCT user_id), count(DISTINCT dest_id),
               count(DISTINCT user_id || ':' || dest_id)
        FROM ratings
    """
    (exact,) = rows_of(run_sql(statement, data_dir))
    row = exploration.approx_dataset_overview(spark, data_dir).first()
    assert row.num_ratings == exact[0]
    assert row[1:4] == pytest.approx(exact[1:], rel=0.03, abs=2)
    assert row.density_pct == pytest.approx(100 * row[3] / (row[1] * row[2]))


def test_approx_destination_reach(spark, data_dir, tmp_path):
    statement = f"""
        WITH {sql.VALID}, {sql.TAGS}
        SELECT 'destination', dest_id::VARCHAR, count(*), count(DISTINCT user_id)
        FROM valid GROUP BY ALL
        UNION ALL
        SELECT 'category', category, count(*), count(DISTINCT user_id)
        FROM valid JOIN tags USING (dest_id) GROUP BY ALL
    """
    exact = rows_of(run_sql(statement, data_dir))
    rows = rows_of(exploration.approx_destination_reach(spark, data_dir, str(tmp_path)))
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in exact], rel=0.03, abs=2
    )

    total_reach = sketches.reach(
        spark.read.parquet(str(tmp_path / "reach_summaries"))
    ).first()
    num_raters = (
        Tables(spark, data_dir).valid_ratings().select("user_id").distinct().count()
    )
    assert total_reach.num_users == pytest.approx(num_raters, rel=0.03)


def test_approx_error_quantiles(spark, data_dir):
    statement = f"""
        WITH {sql.VALID}, {sql.predicted("valid")}
        SELECT dest_id, list_sort(list(abs(prediction - rating)))
        FROM predicted WHERE prediction IS NOT NULL GROUP BY dest_id
    """
    exact = dict(rows_of(run_sql(statement, data_dir)))
    rows = rows_of(model_quality.approx_error_quantiles(spark, data_dir))
    assert [row[0] for row in rows] == list(exact)
    for dest_id, count, *quantiles, max_error in rows:
        errors = exact[dest_id]
        assert (count, max_error) == (len(errors), errors[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(errors, value) + 1
            max_rank = bisect_right(errors, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_random_split(spark, data_dir):
    result = splitting.random_split(spark, data_dir)
    original = Tables(spark, data_dir)["ratings"].select("user_id", "dest_id", "rating")
    assert_same_rows(result.drop("split"), original)
    assert_same_rows(result, splitting.random_split(spark, data_dir))
    rows = rows_of(result)
    hot_dest_id = Counter(row[1] for row in rows).most_common(1)[0][0]
    for subset in (rows, [row for row in rows if row[1] == hot_dest_id]):
        train_count = sum(row[3] == "train" for row in subset)
        assert abs(train_count - 0.8 * len(subset)) <= 2 * math.sqrt(len(subset))


def check_segments(result, users):
    """Validate cluster assignments and return the ratio of within-cluster to total variance."""
    ids, points = map(np.array, zip(*rows_of(users)))
    actual_ids, labels, distances = map(np.array, zip(*rows_of(result)))
    num_segments = min(5, len(np.unique(points, axis=0)))
    assert actual_ids.tolist() == ids.tolist()
    assert list(dict.fromkeys(labels)) == list(range(num_segments))
    assert len(np.unique(np.c_[points, labels], axis=0)) == len(
        np.unique(points, axis=0)
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_segments)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(ids)), labels])
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.97
    return np.square(distances).sum() / max(
        np.square(points - points.mean(axis=0)).sum(), 1e-9
    )


@pytest.mark.parametrize("data", ["small_dir", "medium_dir", "odd_dir"])
def test_traveler_segments(spark, data, request):
    input_dir = request.getfixturevalue(data)
    users = Tables(spark, input_dir)["user_factors"]
    assert check_segments(tastes.traveler_segments(spark, input_dir), users) <= 0.7


def test_segments_converge_regardless_of_vector_scale(spark):
    rows = list(
        enumerate((np.random.default_rng(0).normal(size=(1_500, 2)) * 1e-4).tolist())
    )
    users = spark.createDataFrame(rows, "user_id bigint, features array<float>")
    assert check_segments(segments.segment_travelers(users, rank=2), users) <= 0.7


def test_single_traveler_forms_one_segment(spark):
    users = spark.createDataFrame(
        [(7, [1.0, 2.0])], "user_id bigint, features array<float>"
    )
    assert rows_of(segments.segment_travelers(users, rank=2)) == [(7, 0, 0.0)]


@pytest.mark.parametrize("values", [[0.1], [0.1, 0.7, 9], [0, 1e-6, 1e-3, 1, 1e3]])
def test_one_segment_per_distinct_vector_up_to_segment_limit(spark, values):
    rows = list(
        enumerate([[float(value), 0.3] for value in values + values[-1:] * 200])
    )
    users = spark.createDataFrame(rows, "user_id bigint, features array<float>")
    assert check_segments(segments.segment_travelers(users, rank=2), users) < 1e-9


def test_predicted_interests_cover_every_rater(spark, data_dir):
    statement = f"""
        WITH {sql.VALID}, {sql.INTERESTS}
        SELECT user_id, primary_category FROM interests SEMI JOIN valid USING (user_id)
    """
    expected = []
    for user_id, label in rows_of(run_sql(statement, data_dir)):
        split = "train" if brute_force.bucket(user_id) < 8_000 else "test"
        expected.append((user_id, split if label else "unlabeled", label))
    rows = rows_of(tastes.predict_primary_category(spark, data_dir))
    assert [row[:3] for row in rows] == expected
    assert {row[3] for row in rows} <= {row[2] for row in rows if row[1] == "train"}


@pytest.mark.parametrize(
    ("data", "accuracy"), [("small_dir", 0.55), ("medium_dir", 0.75)]
)
def test_predicted_interests_match_held_out_labels(spark, data, accuracy, request):
    rows = rows_of(
        tastes.predict_primary_category(spark, request.getfixturevalue(data))
    )
    assert np.mean([row[2] == row[3] for row in rows if row[1] == "test"]) >= accuracy

"""Check that the refresh stream shuffles ratings, not normal equations. Edge-case data is synthetic."""

import math
import re

from roamrank import limits
from roamrank.model import ALSSettings
from roamrank.plans import streams
from roamrank.sources.tables import Tables
from roamrank.streaming import serving
from tests import brute_force, made_up
from tests.comparison import assert_same_rows

DEST_VECTORS = [
    (dest_id, [1.0 + (dest_id + 1) * dim % 7 for dim in range(8)])
    for dest_id in range(6)
]


def add_timestamps(rows):
    return [(*row, None, made_up.START) for row in rows]


def expected_recommendations(ratings):
    dest_factors = brute_force.as_vectors(DEST_VECTORS)
    valid_ratings = [
        row for row in made_up.valid_rows(ratings) if row[1] in dest_factors
    ]
    user_factors = brute_force.fit_side(valid_ratings, dest_factors)
    return brute_force.top_lists(
        user_factors, dest_factors, seen={row[:2] for row in valid_ratings}
    )


def run_and_get_last_plan(spark, data_dir, out_dir, capsys):
    """Run the stream and return the last micro-batch's plan, which lists upstream operators last."""
    tables = Tables(spark, data_dir)
    ratings_stream = tables.stream("ratings")
    dest_factors_df = tables["dest_factors"]
    job = serving.refresh_recommendations(
        ratings_stream, dest_factors_df, ALSSettings(rank=8), tables["ratings"], out_dir
    )
    query = job.start()
    query.awaitTermination()
    query.explain()
    return capsys.readouterr().out


def test_only_raw_ratings_are_shuffled(
    spark, small_dir, tmp_path, capsys, written_plans
):
    _, pre_shuffle_plan = run_and_get_last_plan(
        spark, small_dir, str(tmp_path), capsys
    ).split("Exchange hashpart")
    assert "Aggregate" not in pre_shuffle_plan and "Join" not in pre_shuffle_plan
    assert "MapInArrow" in written_plans[-1] and "Join" not in written_plans[-1]


def test_hot_user_key_is_salted_after_restart(spark, tmp_path, capsys, configure):
    initial_ratings = add_timestamps(
        (user_id, user_id % 6, 3.0) for user_id in range(40)
    )
    skewed_ratings = add_timestamps((7, i % 3, 1.0 + i % 5) for i in range(3_000))
    data_dir = made_up.write_tables(
        tmp_path / "data", ratings=initial_ratings, dest_factors=DEST_VECTORS
    )
    dirs = data_dir, str(tmp_path / "out")
    streams.stream_refresh_recommendations(spark, *dirs)

    for part in range(3):
        made_up.add_file(tmp_path / "data", "ratings", skewed_ratings[part::3])
    configure({limits.TASK_ROWS.key: "2000", "spark.sql.shuffle.partitions": "3"})

    assert re.search(
        r"hashpartitioning\(user_id#\w+, _salt",
        run_and_get_last_plan(spark, *dirs, capsys),
    )
    result = streams.stream_refresh_recommendations(spark, *dirs)
    assert_same_rows(result, expected_recommendations(initial_ratings + skewed_ratings))


def test_keeps_duplicate_ratings_and_ignores_invalid_rows(
    spark, tmp_path, either_route
):
    invalid_rows = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (1, 2, None),
        (1, 3, math.nan),
        (3, 99, 3.0),
    ]
    ratings = add_timestamps(
        [(1, 0, 5.0), (1, 0, 5.0), (1, 0, 1.0), (1, 1, 2.0), (2, 4, 4.0), *invalid_rows]
    )
    data_dir = made_up.write_tables(
        tmp_path, parts=2, ratings=ratings, dest_factors=DEST_VECTORS
    )
    result = streams.stream_refresh_recommendations(spark, data_dir)
    assert_same_rows(result, expected_recommendations(ratings))

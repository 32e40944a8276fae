"""Compare jobs that have no exact SQL equivalent with brute-force reference implementations."""

import math
from collections import Counter

import pytest

from roamrank.jobs import find_jobs
from roamrank.plans import modeling, relations, scoring, streams
from roamrank.sources import model_store
from roamrank.sources.tables import Tables
from tests import brute_force
from tests.comparison import assert_same_rows, documented_columns, rows_of, sides_of
from tests.made_up import valid_rows

JOBS = find_jobs()

# Expected output of summary jobs on empty input. All other jobs return no rows.
EMPTY_INPUT_RESULTS = {
    "approx_dataset_overview": [(0, 0, 0, 0, None)],
    "evaluate_default_model": [(0, 0, None, None, None)],
    "retrain_and_promote": [(0, 0, None, None, "stored")],
    "run_summary": [(0, 0, 0, 0, "default", 10, 0.1, None, None)],
    "tune_with_validation": [(0, 0, 0, 5, 0.01, None, None, None)],
    "cross_validate_model": [(fold, 0, 0, None, None) for fold in range(5)],
    "compare_split_methods": [
        (method, 0, 0, 0, None, None, None) for method in ("hash", "random", "latest")
    ],
    "grid_search": [
        (1, 5, 0.01, 10, 0, None, True, True),
        (2, 5, 0.1, 10, 0, None, False, False),
        (3, 10, 0.01, 10, 0, None, False, False),
        (4, 10, 0.1, 10, 0, None, False, False),
        (5, 15, 0.05, 10, 0, None, False, False),
        (6, 15, 0.1, 10, 0, None, False, False),
    ],
}


@pytest.fixture
def ratings(odd_tables):
    return valid_rows(odd_tables["ratings"])


@pytest.fixture
def places(odd_tables):
    return brute_force.as_vectors(odd_tables["dest_factors"])


def vectors_to_rows(vectors):
    return [(key, vector.tolist()) for key, vector in vectors.items()]


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if not job.sql])
def test_job_output_on_empty_tables(spark, name, empty_dir):
    result = JOBS[name].run(spark, empty_dir)
    assert result.columns == documented_columns(JOBS[name].description)
    assert_same_rows(result, EMPTY_INPUT_RESULTS.get(name, []))


def test_edge_case_data_contains_hot_keys(odd_tables):
    rows = odd_tables["ratings"]
    assert Counter(rows).most_common(1)[0][1] >= len(rows) // 3


def test_bias_baseline_model(spark, odd_dir, ratings, either_route):
    expected = brute_force.adjusted_ratings(ratings)
    assert_same_rows(modeling.bias_baseline_model(spark, odd_dir), expected)


def test_dense_rating_core(spark, odd_dir, ratings, either_route):
    assert_same_rows(
        relations.dense_rating_core(spark, odd_dir), brute_force.dense_core(ratings)
    )


def test_rating_graph_components(spark, odd_dir, ratings, either_route):
    expected = brute_force.components(ratings)
    assert len({row[2] for row in expected}) == 3
    assert_same_rows(relations.rating_graph_components(spark, odd_dir), expected)


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_allocate_limited_offers(spark, data, request):
    tables = Tables(spark, request.getfixturevalue(data))
    user_factors, dest_factors = sides_of(tables.stored_model())
    catalog_factors = {
        row[0]: dest_factors[row[0]]
        for row in rows_of(tables["destinations"])
        if row[0] in dest_factors
    }
    seen = set(rows_of(tables["ratings"].select("user_id", "dest_id")))
    expected = brute_force.allocate(
        user_factors, catalog_factors, seen, room=math.ceil(len(user_factors) / 100)
    )
    assert_same_rows(scoring.allocate_limited_offers(spark, tables.folder), expected)


def test_fold_in_new_travelers(
    spark, odd_dir, odd_tables, ratings, places, tmp_path, either_route
):
    stored_factors = brute_force.as_vectors(odd_tables["user_factors"])
    new_factors = brute_force.fit_side(
        [row for row in ratings if row[0] not in stored_factors], places
    )

    result = modeling.fold_in_new_travelers(spark, odd_dir, str(tmp_path))

    expected = [
        (user_id, *entry)
        for user_id, vector in vectors_to_rows(new_factors)
        for entry in enumerate(vector)
    ]
    assert expected
    assert_same_rows(result, expected)
    written_df = spark.read.parquet(str(tmp_path / "user_factors"))
    assert_same_rows(
        written_df, vectors_to_rows(stored_factors | new_factors), tolerance=1e-6
    )
    assert set(rows_of(odd_tables["user_factors"])) <= set(rows_of(written_df))


def test_refresh_stored_model(spark, odd_dir, ratings, places, tmp_path, either_route):
    expected_progress, user_factors, places = brute_force.refresh(
        ratings, places, iterations=10
    )

    assert_same_rows(
        modeling.refresh_stored_model(spark, odd_dir, str(tmp_path)), expected_progress
    )

    saved_model, _ = model_store.load_model(spark, str(tmp_path / "model"))
    assert_same_rows(saved_model.users, vectors_to_rows(user_factors), tolerance=1e-6)
    assert_same_rows(saved_model.destinations, vectors_to_rows(places), tolerance=1e-6)


def test_stream_refresh_recommendations(spark, odd_dir, ratings, places, either_route):
    user_factors = brute_force.fit_side(ratings, places)
    expected = brute_force.top_lists(
        user_factors, places, seen={row[:2] for row in ratings}
    )
    assert_same_rows(streams.stream_refresh_recommendations(spark, odd_dir), expected)

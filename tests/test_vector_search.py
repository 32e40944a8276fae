"""Tests for exact and approximate vector search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.model import FactorModel
from roamrank.operators import approximate, recommend, tiles
from roamrank.operators.exclusions import Exclusions
from roamrank.operators.regions import OVERSIZE_FACTOR, Regions
from roamrank.operators.vector_search import VectorSearch
from roamrank.plans import scoring
from roamrank.sources.tables import Tables
from tests import brute_force
from tests.comparison import assert_same_rows, rows_of


def create_vectors_df(spark, id_col, vectors):
    rows = [
        (index, [float(value) for value in vector])
        for index, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, f"{id_col} bigint, features array<float>")


def collect_vectors(df):
    return brute_force.as_vectors(rows_of(df))


@pytest.fixture
def model(spark):
    rng = np.random.default_rng(3)
    dest_factors = rng.normal(size=(40, 4)) * rng.exponential(size=(40, 1))
    users = create_vectors_df(spark, "user_id", rng.normal(size=(50, 4)))
    return FactorModel(
        users,
        create_vectors_df(
            spark, "dest_id", np.vstack([dest_factors, dest_factors[:10]])
        ),
        4,
    )


@pytest.fixture
def seen():
    rng = np.random.default_rng(4)
    pairs = {
        (int(user_id), int(dest_id))
        for user_id, dest_id in rng.integers(0, 55, (700, 2))
    }
    return (
        pairs
        | {(0, dest_id) for dest_id in range(50)}
        | {(1, dest_id) for dest_id in range(2, 50)}
    )


@pytest.fixture
def seen_table(spark, seen):
    return spark.createDataFrame(sorted(seen) * 2, "user_id bigint, dest_id bigint")


@pytest.mark.parametrize("n", [3, 20])
def test_unseen_recommendations_match_brute_force(
    model, seen, seen_table, n, either_route
):
    user_factors = collect_vectors(model.users)
    dest_factors = collect_vectors(model.destinations)
    expected = brute_force.top_lists(user_factors, dest_factors, n, seen)
    assert_same_rows(recommend.top_scores(model, n, seen_table), expected)


def test_matches_are_empty_when_all_destinations_are_seen(
    model, seen_table, either_route
):
    matches_df = VectorSearch(model.destinations, 4).top_lists(
        model.users, 5, Exclusions(seen_table)
    )
    match_counts = dict(matches_df.select("user_id", F.size("matches")).collect())
    assert (len(match_counts), match_counts[0], match_counts[2]) == (50, 0, 5)


def test_top_travelers_are_merged_across_batches(
    spark, model, seen, seen_table, configure
):
    configure(
        {
            limits.BROADCAST_ROWS.key: "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
        }
    )
    small_model = FactorModel(
        model.users.coalesce(1), model.destinations.filter("dest_id < 8"), 4
    )
    swapped_pairs = {pair[::-1] for pair in seen}
    dest_factors = collect_vectors(small_model.destinations)
    user_factors = collect_vectors(small_model.users)
    expected = brute_force.top_lists(dest_factors, user_factors, 3, swapped_pairs)
    assert_same_rows(
        recommend.top_travelers_per_destination(small_model, 3, seen_table), expected
    )


@pytest.fixture
def visited_share(monkeypatch):
    """Return a function giving the fraction of (query, tile) pairs scanned by the last search."""
    visits_per_tile = []
    visit_tiles = tiles.visit_tiles

    def record_visits(queries, candidates, *args):
        visits_per_tile.append(
            queries.count() / candidates.select("tile").distinct().count()
        )
        return visit_tiles(queries, candidates, *args)

    monkeypatch.setattr(tiles, "visit_tiles", record_visits)
    return lambda num_queries: visits_per_tile[-1] / num_queries


def test_low_norm_tiles_are_pruned(model, as_if_large, visited_share):
    recommend.top_scores(model, 1)
    assert 0 < visited_share(50) < 0.5


def test_low_norm_tiles_are_pruned_per_category(
    spark, model, as_if_large, visited_share
):
    tags = spark.range(50).selectExpr("id AS dest_id", "string(id % 2) AS category")
    user_factors = collect_vectors(model.users)
    dest_factors = collect_vectors(model.destinations)
    expected = []
    for category in (0, 1):
        category_factors = {
            dest_id: vector
            for dest_id, vector in dest_factors.items()
            if dest_id % 2 == category
        }
        recommendations = brute_force.top_lists(user_factors, category_factors, 1)
        expected += [
            (user_id, str(category), *entry) for user_id, *entry in recommendations
        ]
    assert_same_rows(recommend.best_per_category(model, tags), expected)
    assert 0 < visited_share(50) < 0.6


def test_cosine_search_prunes_tiles_by_direction(spark, configure, visited_share):
    configure({limits.BROADCAST_ROWS.key: "50"})
    destinations = create_vectors_df(
        spark, "dest_id", np.random.default_rng(7).normal(size=(600, 3))
    )
    unit_vectors = {
        dest_id: vector / np.linalg.norm(vector)
        for dest_id, vector in collect_vectors(destinations).items()
    }
    expected = brute_force.top_lists(
        unit_vectors, unit_vectors, 5, {(dest_id, dest_id) for dest_id in unit_vectors}
    )
    assert_same_rows(
        recommend.similar_destinations(FactorModel(destinations, destinations, 3)),
        expected,
    )
    assert 0 < visited_share(600) < 0.5


def test_region_sizes_are_bounded_with_small_initial_sample(spark, configure):
    configure({limits.TASK_ROWS.key: "40"})
    users = create_vectors_df(
        spark, "user_id", np.random.default_rng(8).normal(size=(4_000, 3))
    )
    regions = Regions(users, size=25, min_points=6)
    sizes = [size for _, size in rows_of(regions.placed.groupBy("tile").count())]
    assert sum(sizes) == 4_000 and 6 <= min(sizes) <= max(sizes) <= OVERSIZE_FACTOR * 25


def test_full_reach_is_exact_with_multilevel_regions(spark, configure):
    configure({limits.TASK_ROWS.key: "40"})
    users = create_vectors_df(
        spark, "user_id", np.random.default_rng(9).normal(size=(700, 3))
    )
    check_neighbors(
        approximate.find_nearest_travelers(users, region_size=25, reach=1.0), users, 1.0
    )


def check_neighbors(result, users, min_recall):
    """Assert neighbor lists are well formed and meet `min_recall`, counting ties as hits."""
    vectors = collect_vectors(users)
    points = np.array(list(vectors.values()))
    expected_length = min(5, len(vectors) - 1)
    neighbors_by_user = {user_id: [] for user_id in vectors}
    for user_id, rank, neighbor_id, distance in rows_of(result):
        assert neighbor_id != user_id and rank == len(neighbors_by_user[user_id]) + 1
        assert distance == pytest.approx(
            np.linalg.norm(vectors[user_id] - vectors[neighbor_id])
        )
        neighbors_by_user[user_id].append((distance, neighbor_id))
    num_hits = 0
    for user_id, neighbors in neighbors_by_user.items():
        assert len(set(neighbors)) == expected_length and neighbors == sorted(neighbors)
        kth_distance = np.sort(np.linalg.norm(points - vectors[user_id], axis=1))[
            expected_length
        ]
        num_hits += sum(distance <= kth_distance + 1e-12 for distance, _ in neighbors)
    assert num_hits >= min_recall * expected_length * len(neighbors_by_user)


def test_similar_travelers_recall_on_sample_data(spark, medium_dir):
    users = Tables(spark, medium_dir)["user_factors"]
    check_neighbors(scoring.approx_similar_travelers(spark, medium_dir), users, 0.95)


def test_similar_travelers_recall_with_many_regions(spark, medium_dir):
    users = Tables(spark, medium_dir)["user_factors"]
    check_neighbors(
        approximate.find_nearest_travelers(users, region_size=30), users, 0.93
    )


def test_full_reach_is_exact_with_many_duplicate_vectors(spark, either_route):
    points = np.vstack(
        [np.random.default_rng(5).normal(size=(140, 8)), np.zeros((70, 8))]
    )
    users = create_vectors_df(spark, "user_id", points)
    check_neighbors(
        approximate.find_nearest_travelers(users, region_size=20, reach=1.0), users, 1.0
    )


@pytest.mark.parametrize("count", [1, 3])
def test_similar_travelers_with_fewer_than_k_users(spark, count):
    users = create_vectors_df(spark, "user_id", np.eye(8)[:count])
    check_neighbors(approximate.find_nearest_travelers(users), users, 1.0)


def check_approx_recommendations(result, model):
    user_factors = collect_vectors(model.users)
    dest_factors = collect_vectors(model.destinations)
    dest_matrix = np.array(list(dest_factors.values()))
    fifth_best_scores = {
        user_id: np.sort(dest_matrix @ vector)[-5]
        for user_id, vector in user_factors.items()
    }
    rows = rows_of(result)
    assert (
        len({(user_id, dest_id) for user_id, _, dest_id, _ in rows})
        == len(rows)
        == 5 * len(user_factors)
    )
    assert np.allclose(
        [row[3] for row in rows],
        [user_factors[u] @ dest_factors[d] for u, _, d, _ in rows],
    )
    assert (
        np.mean(
            [
                score >= fifth_best_scores[user_id] - 1e-12
                for user_id, _, _, score in rows
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_recommendations_have_high_recall(spark, data, request):
    data_dir = request.getfixturevalue(data)
    model = Tables(spark, data_dir).stored_model()
    check_approx_recommendations(scoring.approx_recommend_all(spark, data_dir), model)


def test_pruning_removes_most_destinations(spark, medium_dir):
    model = Tables(spark, medium_dir).stored_model()
    assert (
        approximate.prune_destinations(model).destinations.count()
        < model.destinations.count() / 5
    )


def test_user_sample_grows_when_any_destination_can_rank_first(spark):
    rng = np.random.default_rng(6)
    dest_factors = rng.normal(size=(300, 8))
    dest_factors /= np.linalg.norm(dest_factors, axis=1, keepdims=True)
    users = create_vectors_df(spark, "user_id", rng.normal(size=(1_500, 8)))
    model = FactorModel(users, create_vectors_df(spark, "dest_id", dest_factors), 8)
    check_approx_recommendations(
        recommend.top_scores(approximate.prune_destinations(model, panel_size=10)),
        model,
    )

"""Small synthetic test cases with expected results calculated by hand, independently of any SQL."""

import math
from datetime import timedelta

from roamrank.plans import model_quality, relations, scoring, streams
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import START, write_tables


def make_padded_vector(*leading_values):
    return [*map(float, leading_values), *[0.0] * (8 - len(leading_values))]


def rated(user_id, dest_id, rating, days=0):
    return user_id, dest_id, rating, START, START + timedelta(days=days)


def test_ranking_metrics(spark, tmp_path):
    test_ids = [
        dest_id for dest_id in range(60) if brute_force.bucket(1, dest_id) >= 8_000
    ]
    train_ids = [dest_id for dest_id in range(60) if dest_id not in test_ids]
    # Sorted by descending score. The first destination is excluded because it has a training row,
    # so the next five are recommended, with hits at ranks 2 and 5.
    ranked_ids = [
        train_ids[0],
        test_ids[0],
        test_ids[1],
        train_ids[1],
        train_ids[2],
        test_ids[2],
        test_ids[3],
    ]
    relevant_ratings = [
        rated(1, dest_id, 3.5) for dest_id in [*test_ids[1:5], test_ids[1]]
    ]
    data_dir = write_tables(
        tmp_path,
        user_factors=[(1, make_padded_vector(1)), (2, make_padded_vector(1))],
        dest_factors=[
            (dest_id, make_padded_vector(10 - i))
            for i, dest_id in enumerate(ranked_ids)
        ],
        ratings=[
            rated(1, train_ids[0], 5.0),
            rated(1, test_ids[0], 3.4),
            *relevant_ratings,
        ],
    )
    dcg = 1 / math.log2(3) + 1 / math.log2(6)
    ideal_dcg = 1 + 1 / math.log2(3) + 1 / 2 + 1 / math.log2(5)
    expected = [(1, 2 / 5, 2 / 4, 1.0, dcg / ideal_dcg)]
    assert_same_rows(model_quality.ranking_metrics(spark, data_dir), expected)


def test_explain_recommendations(spark, tmp_path):
    dest_vectors = {
        10: (3, 4),
        11: (0, 2),
        12: (0, 0),
        20: (1, 0),
        21: (0, 1),
        22: (0, 7),
        23: (6, 8),
    }
    data_dir = write_tables(
        tmp_path,
        user_factors=[(1, make_padded_vector(1, 1))],
        dest_factors=[
            (dest_id, make_padded_vector(*vector))
            for dest_id, vector in dest_vectors.items()
        ],
        ratings=[
            rated(1, 20, 5.0),
            rated(1, 21, 3.5),
            rated(1, 22, 4.0),
            rated(1, 23, 3.4),
        ],
    )
    # Destination 23 has cosine similarity 1 with 10 but is rated below the like threshold.
    # Destinations 21 and 22 tie on similarity.
    expected = [(1, 1, 10, 21, 0.8), (1, 2, 11, 21, 1.0), (1, 3, 12, None, None)]
    assert_same_rows(scoring.explain_recommendations(spark, data_dir), expected)


def test_neighbor_recommendations(spark, tmp_path):
    ratings = [
        rated(user_id, dest_id, 3.0) for user_id in range(5) for dest_id in (10, 11, 12)
    ]
    ratings += [rated(user_id, 13, 3.0) for user_id in range(4)]
    ratings += [rated(7, 10, 2.0), rated(7, 10, 4.0), rated(7, 11, 5.0)]
    ratings += [rated(8, 10, 1.0), rated(8, 12, None)]
    # Destinations 10, 11 and 12 have 7, 6 and 5 distinct raters; 13 has only four co-raters.
    expected = [(7, 1, 12, 3 * 5 / 7 + 5 * 5 / 6), (8, 1, 11, 1 * 6 / 7)]
    result = relations.neighbor_recommendations(
        spark, write_tables(tmp_path, ratings=ratings)
    )
    assert_same_rows(result, expected)


def test_cold_start_recommendations(spark, tmp_path):
    ratings_by_dest = {
        10: [5.0] * 5,
        11: [2.0] * 7 + [2.2],
        12: [4.0] * 5,
        13: [5.0] * 4,
        14: [5.0] * 5,
    }
    ratings = [
        rated(99, dest_id, value)
        for dest_id, values in ratings_by_dest.items()
        for value in values
    ]
    data_dir = write_tables(
        tmp_path,
        travelers=[(1, " Alpine", None), (2, None, "alpine"), (3, "alpine", None)],
        user_factors=[(3, make_padded_vector(1))],
        destinations=[(dest_id, "") for dest_id in (10, 11, 12, 13)],
        destination_categories=[(11, "ALPINE "), (11, "alpine"), (13, "alpine")],
        ratings=[*ratings, rated(2, 10, 0.0)],
    )
    # Destination 13 has only four ratings and 14 is missing from the destinations table.
    # The mean rating for 11 is exactly 2.025.
    expected = [(1, 1, 11, 2.03, True), (1, 2, 10, 5.0, False), (1, 3, 12, 4.0, False)]
    expected += [(2, 1, 12, 4.0, False), (2, 2, 11, 2.03, False)]
    assert_same_rows(scoring.cold_start_recommendations(spark, data_dir), expected)


def test_stream_plan_requests(spark, tmp_path):
    day = timedelta(days=1)
    requests = [
        (1, 1, 2, START),
        (2, 1, None, START + day),
        (3, 1, 0, START),
        (4, 2, 5, START),
    ]
    data_dir = write_tables(
        tmp_path,
        user_factors=[(1, make_padded_vector(0.5))],
        dest_factors=[
            (10, make_padded_vector(9)),
            (11, make_padded_vector(4.25)),
            (12, make_padded_vector(4.25)),
            (13, make_padded_vector(99)),
        ],
        destinations=[(10, "Ten"), (11, None), (12, "Twelve")],
        ratings=[rated(1, 10, None, days=1)],
        plan_requests=[*requests, requests[0]],
    )
    # The rating row for destination 10 arrives exactly at the second request's timestamp.
    # Destination 13 is missing from the destinations table.
    expected = [(1, 1, 1, 10, "Ten", 4.5), (1, 2, 1, 11, None, 2.13)]
    expected += [(2, 1, 1, 11, None, 2.13), (2, 2, 1, 12, "Twelve", 2.13)]
    assert_same_rows(streams.stream_plan_requests(spark, data_dir), expected)

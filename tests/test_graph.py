"""Tests for k-cores, connected components and overlaps on worst-case graphs for naive algorithms."""

import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roamrank import limits
from roamrank.operators import co_rating, graph
from tests import brute_force
from tests.comparison import assert_same_rows


def pairs_to_ratings(pairs):
    return [(user_id, dest_id, 3.0) for user_id, dest_id in pairs]


def create_ratings_df(spark, ratings):
    return spark.createDataFrame(
        ratings, "user_id bigint, dest_id bigint, rating double"
    )


def count_calls(monkeypatch, func_name):
    calls, original = [], getattr(graph, func_name)
    monkeypatch.setattr(
        graph,
        func_name,
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    return calls


def make_cascading_prune_graph(length):
    """Build a banded graph where each removal triggers the next, attached to a stable k-core."""
    band_edges = [
        (user_id, user_id + offset) for user_id in range(length) for offset in range(5)
    ]
    return pairs_to_ratings(
        band_edges
        + [
            (-user_id, length + offset)
            for user_id in range(1, 7)
            for offset in range(6)
        ]
    )


def test_k_core_prunes_deep_cascade_in_one_pass(spark, monkeypatch):
    ratings = make_cascading_prune_graph(300)
    peel_calls = count_calls(monkeypatch, "_peel")
    expected = brute_force.dense_core(ratings)
    assert_same_rows(graph.find_k_core(create_ratings_df(spark, ratings)), expected)
    assert (len(expected), len(peel_calls)) == (36, 1)


def test_peels_200_000_edge_cascade_within_time_limit():
    user_ids = np.repeat(np.arange(100_000), 2)
    degrees = np.r_[4, np.full(199_999, 5)]
    chain = {"user_id": user_ids, "dest_id": user_ids + np.tile([0, 1], 100_000)}
    edges = pa.table(
        {**chain, "dest_degree": degrees, "user_degree": np.full(200_000, 5)}
    )
    start_time = time.process_time()
    assert len(graph._peel_chunk(edges, 5)) == 100_001
    assert time.process_time() - start_time < 10


def test_k_core_prunes_cascade_across_partitions(spark, as_if_large):
    ratings = make_cascading_prune_graph(70)
    assert_same_rows(
        graph.find_k_core(create_ratings_df(spark, ratings)),
        brute_force.dense_core(ratings),
    )


def test_k_core_can_be_empty(spark):
    ratings = pairs_to_ratings(
        (user_id, dest_id) for user_id in range(4) for dest_id in range(9)
    )
    assert graph.find_k_core(create_ratings_df(spark, ratings)).isEmpty()


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converge_quickly_on_long_chains(
    spark, configure, monkeypatch, shuffled
):
    configure({limits.TASK_ROWS.key: "200"})
    dest_ids = (
        random.Random(0).sample(range(2_000), 2_000) if shuffled else range(2_000)
    )
    user_ids = [user_id for user_id in range(1_999) if user_id != 700]
    ratings = pairs_to_ratings(
        (user_id, dest_ids[user_id + offset])
        for user_id in user_ids
        for offset in (0, 1)
    )
    contract_calls = count_calls(monkeypatch, "_contract")

    result = graph.find_connected_components(
        create_ratings_df(spark, ratings).repartition(8)
    )

    assert_same_rows(result, brute_force.components(ratings))
    assert len(contract_calls) <= 8


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlaps_with_large_catalog_and_long_histories(spark, configure, min_shared):
    configure({limits.HISTORY_CHUNK_SIZE.key: "25"})
    rng = random.Random(0)
    histories = [
        rng.sample(range(400), length) for length in [150, 90, 60, 60] + [3] * 400
    ]
    ratings = pairs_to_ratings(
        (user_id, dest_id)
        for user_id, history in enumerate(histories)
        for dest_id in history
    )
    pair_counts = Counter(
        pair for history in histories for pair in combinations(sorted(history), 2)
    )

    result = co_rating.compute_overlaps(
        create_ratings_df(spark, ratings * 2), min_shared
    )

    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    ]
    assert_same_rows(result.select("dest_a", "dest_b", "num_both"), expected)

"""Tests for column expressions and NumPy helpers."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roamrank.functions import (
    dates,
    errors,
    hashing,
    ratings,
    ridge,
    selection,
    space_tree,
)
from tests import brute_force
from tests.comparison import rows_of

seeds = st.integers(0, 2**32)


def compute_group_means(spark, groups):
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    df = spark.createDataFrame(rows, "key int, rating double")
    return [mean for _, mean in rows_of(df.groupBy("key").agg(ratings.rounded_mean()))]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    groups = [
        [3.0] * 7 + [3.2],
        [-3.0] * 7 + [-3.2],
        [1.005],
        [3.02499999999, 3.02500000001],
    ]
    assert compute_group_means(spark, groups) == [3.03, -3.03, 1.01, 3.03]


def test_rounded_mean_rounds_down_just_below_half(spark):
    assert compute_group_means(
        spark, [[3.024999999999], [3.025] * 99 + [3.0249999999]]
    ) == [3.02, 3.02]


def test_rounded_mean_does_not_overflow_on_large_values(spark):
    assert compute_group_means(spark, [[1e15, 3e15], [1e307, 1e307]]) == [2e15, 1e307]


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    sizes = rng.choices([1, 2, 4, 8, 20, 40], k=600)
    groups = [
        [Decimal(rng.randint(10, 50)) / 10 for _ in range(size)] for size in sizes
    ]
    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for group in groups
    ]
    assert compute_group_means(spark, groups) == [float(mean) for mean in expected]


def test_rmse_band_boundaries(spark):
    expected = [
        (0.79, "Excellent"),
        (0.8, "Good"),
        (1.0, "Acceptable"),
        (1.29, "Acceptable"),
        (1.3, "Needs improvement"),
        (None, None),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "rmse double")
    assert rows_of(df.withColumn("band", errors.rmse_band(F.col("rmse")))) == rows_of(
        expected
    )


def test_hash_buckets_match_reference_md5(spark):
    pairs = [(1, 2), (-5, 0), (2**63 - 1, -(2**63))]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    expected = [(*pair, brute_force.bucket(*pair)) for pair in pairs]
    assert rows_of(df.withColumn("bucket", hashing.bucket("a", "b"))) == rows_of(
        expected
    )


@pytest.mark.parametrize(
    ("instant", "day", "monday"),
    [
        ("2025-01-05T23:59:59.999999Z", date(2025, 1, 5), date(2024, 12, 30)),
        ("2025-01-06T00:00:00Z", date(2025, 1, 6), date(2025, 1, 6)),
        ("1969-12-31T23:59:59.5Z", date(1969, 12, 31), date(1969, 12, 29)),
    ],
)
def test_date_and_week_start_use_utc(spark, instant, day, monday):
    timestamp = F.lit(instant).cast("timestamp")
    result = (
        spark.range(1)
        .select(dates.utc_date(timestamp), dates.utc_week_start(timestamp))
        .first()
    )
    assert tuple(result) == (day, monday)


@given(seeds, st.integers(1, 400), st.sampled_from([1, 5, 30, 100, 2**31 - 1]))
def test_top_candidates_match_full_sort(seed, num_candidates, max_k):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        rng.integers(-2, 3, (size, 3)).astype(float) for size in (9, num_candidates)
    )
    top_k = rng.integers(1, max_k + 1, 9)
    excluded = rng.random((9, num_candidates)) < rng.random()

    result = selection.select_top_candidates(
        queries, candidates, top_k, np.nonzero(excluded)
    )

    scores = queries @ candidates.T
    expected = [
        (row, column, scores[row, column])
        for row in range(9)
        for column in sorted(
            np.flatnonzero(~excluded[row]), key=lambda i: -scores[row, i]
        )[: top_k[row]]
    ]
    assert list(zip(*result)) == expected


@given(
    seeds,
    st.sampled_from([1e-30, 1e-5, 1.0, 1e30]),
    st.sampled_from([1e-12, 1e-7, 1.0]),
    st.sampled_from([None, 9]),
)
def test_prefilter_keeps_top_candidates_indistinguishable_in_float32(
    seed, scale, noise, decimals
):
    rng = np.random.default_rng(seed)
    queries = np.vstack([np.zeros(4), rng.normal(size=(5, 4)) * scale])
    candidates = (1 + noise * rng.normal(size=(150, 4)))[
        rng.integers(0, 150, 403)
    ] * scale
    excluded = rng.random((6, 403)) < rng.random()

    result = selection.select_top_candidates(
        queries, candidates, 5, np.nonzero(excluded), decimals
    )

    scores = sum(np.outer(queries[:, dim], candidates[:, dim]) for dim in range(4))
    sort_keys = scores if decimals is None else np.rint(scores * 10.0**decimals)
    for row in range(6):
        expected = sorted(
            np.flatnonzero(~excluded[row]), key=lambda i: -sort_keys[row, i]
        )[:5]
        assert result.candidates[result.queries == row].tolist() == expected


@pytest.mark.parametrize("width", [7, 231, 2317])
def test_identical_vectors_tie_despite_matmul_rounding(width):
    rng = np.random.default_rng(0)
    candidates = np.tile(rng.normal(size=10), (width, 1))
    no_exclusions = np.empty(0, int)
    _, columns, _ = selection.select_top_candidates(
        rng.normal(size=(300, 10)), candidates, 3, (no_exclusions,) * 2
    )
    assert columns.tolist() == [0, 1, 2] * 300


@given(seeds)
def test_batched_ridge_regression_matches_individual_fits(seed):
    rng = np.random.default_rng(seed)
    entity_ids = rng.integers(0, 12, 40)
    fixed_ids = rng.integers(0, 6, 40)
    targets = rng.random(40)
    fixed_factors = rng.normal(size=(6, 3))
    expected = brute_force.fit_side(
        list(zip(entity_ids, fixed_ids, targets)), dict(enumerate(fixed_factors))
    )

    fitted = {}
    for batch in ridge.build_equation_batches(
        entity_ids, fixed_ids, np.ones(40), targets
    ):
        grams, moments = ridge.build_normal_equations(batch, fixed_factors)
        grams = ridge.unpack_upper_triangles(ridge.pack_upper_triangles(grams), 3)
        penalties = 0.1 * np.bincount(entity_ids)[batch.owners]
        fitted.update(zip(batch.owners, ridge.solve(grams, moments, penalties)))

    assert fitted.keys() == expected.keys()
    assert all(
        np.allclose(fitted[entity_id], expected[entity_id]) for entity_id in expected
    )


@given(seeds)
def test_radius_query_finds_leaf_of_every_point_in_range(seed):
    rng = np.random.default_rng(seed)
    points = np.unique(rng.integers(0, 6, (150, 3)).astype(float), axis=0)
    tree = space_tree.build_tree(points, min_leaf=4)
    _, leaf_ids = space_tree.find_leaves_within_radius(
        tree, points, np.zeros(len(points))
    )
    assert len(leaf_ids) == len(points)
    assert 4 <= np.unique(leaf_ids, return_counts=True)[1].min() < len(points) / 4

    point_leaf_pairs = set(
        zip(
            *space_tree.find_leaves_within_radius(
                tree, points, np.full(len(points), 2.1)
            )
        )
    )

    rows, neighbors = np.nonzero(np.linalg.norm(points[:, None] - points, axis=2) < 2.1)
    assert set(zip(rows, leaf_ids[neighbors])) <= point_leaf_pairs

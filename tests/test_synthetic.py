"""Tests for seeded sampling and synthetic rating generation."""

import math
from collections import Counter, defaultdict

import pytest

from roamrank.functions.tiers import TIER_RANGES
from roamrank.model import ALSSettings
from roamrank.operators import catalog, splits, synthetic, travelers, tuning
from roamrank.plans import generation
from roamrank.sources.tables import Tables
from tests.comparison import assert_same_rows, rows_of


def assert_uniform(counts, choices):
    expected = sum(counts.values()) / len(choices)
    assert set(counts) <= set(choices)
    assert all(
        abs(counts[choice] - expected) <= 5 * math.sqrt(expected) for choice in choices
    )


def ids(spark, col_name, count):
    return spark.range(count).toDF(col_name)


def create_tags_df(spark, count, categories):
    return ids(spark, "dest_id", count).selectExpr(
        "*", f"string(dest_id % {categories}) category"
    )


def test_samples_are_distinct_and_uniform(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    rows = rows_of(generation.sample_destinations_per_traveler(spark, medium_dir))
    draws_by_user = defaultdict(list)
    for user_id, _, draw_no in rows:
        draws_by_user[user_id].append(draw_no)

    assert len({row[:2] for row in rows}) == len(rows)
    assert len(draws_by_user) == tables["travelers"].count()
    assert all(
        sorted(draws) == list(range(1, len(draws) + 1))
        for draws in draws_by_user.values()
    )
    assert_uniform(Counter(map(len, draws_by_user.values())), range(10, 23))
    assert_uniform(
        Counter(row[1] for row in rows), dict(rows_of(tables["destinations"]))
    )


@pytest.mark.parametrize("size", [0, 1, 10])
def test_sampling_small_catalog_returns_all_destinations(spark, size):
    sampled_df = synthetic.sample_destinations(
        ids(spark, "user_id", 9), ids(spark, "dest_id", size)
    )
    expected = [(user_id, dest_id) for user_id in range(9) for dest_id in range(size)]
    assert rows_of(sampled_df.drop("draw_no")) == expected


def test_preferences_are_distinct_and_uniform(spark, medium_dir):
    rows = rows_of(generation.assign_traveler_preferences(spark, medium_dir))
    categories = {row[1] for row in rows}
    assert len(categories) == 5
    assert_uniform(
        Counter(row[1:] for row in rows),
        [(a, b) for a in categories for b in categories - {a}],
    )


def test_secondary_preference_is_null_with_single_category(spark):
    preferences = synthetic.assign_preferences(
        ids(spark, "user_id", 3), create_tags_df(spark, 4, categories=1)
    )
    assert rows_of(preferences) == [(user_id, "0", None) for user_id in range(3)]


def test_generated_ratings_cover_tier_ranges(spark, small_dir):
    tags = set(
        rows_of(catalog.clean_tags(Tables(spark, small_dir)["destination_categories"]))
    )
    preferences = rows_of(generation.assign_traveler_preferences(spark, small_dir))
    preferences_by_user = {
        user_id: dict(zip(TIER_RANGES, categories))
        for user_id, *categories in preferences
    }
    ratings_by_tier = defaultdict(set)
    for user_id, dest_id, rating in rows_of(
        generation.generate_synthetic_ratings(spark, small_dir)
    ):
        matching_tiers = [
            tier
            for tier, category in preferences_by_user[user_id].items()
            if (dest_id, category) in tags
        ]
        ratings_by_tier[[*matching_tiers, "other"][0]].add(rating)
    for tier, (low, high) in TIER_RANGES.items():
        assert ratings_by_tier[tier] == {
            tenths / 10 for tenths in range(int(low * 10), int(high * 10) + 1)
        }


def test_generated_ratings_are_independent_of_partitioning(
    spark, odd_dir, either_route
):
    tables = Tables(spark, odd_dir)
    tags = catalog.clean_tags(tables["destination_categories"])
    inputs = [
        df.repartition(7) for df in (tables["travelers"], tables["destinations"], tags)
    ]
    expected = generation.generate_synthetic_ratings(spark, odd_dir)
    assert_same_rows(synthetic.generate_ratings(*inputs), expected)


def test_ground_truth_preferences_can_be_recovered(spark):
    users = ids(spark, "user_id", 2_000)
    tags = create_tags_df(spark, 40, categories=5)
    ratings = synthetic.generate_ratings(users, ids(spark, "dest_id", 40), tags)

    metrics = tuning.run_trial(*splits.by_hash(ratings), ALSSettings(rank=5)).error
    assert metrics.rmse < 0.95 * metrics.mean_rmse

    ground_truth_df = synthetic.assign_preferences(users, tags)
    inferred_df = travelers.inferred_preferences(ratings, tags)
    assert (
        ground_truth_df.join(inferred_df, ["user_id", "primary_category"]).count()
        > 0.85 * 2_000
    )

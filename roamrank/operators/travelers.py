"""Traveler rating histories, profiles and inferred preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import tiers
from roamrank.functions.ratings import rounded_mean
from roamrank.operators import catalog, joins, ranking, sizing


def filter_known(requested_users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct requested ``user_id`` values that appear in ``ratings``."""
    known_users = ratings.select("user_id").distinct()
    return requested_users.select("user_id").distinct().join(known_users, "user_id")


def get_requested_ratings(requested_users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the requested travelers' ratings, materialized to avoid rescanning ``ratings``."""
    projected = ratings.select("user_id", "dest_id", "rating")
    user_ids = requested_users.select("user_id").distinct()
    return sizing.stage_unless_small(
        joins.lookup_join(projected, user_ids, "user_id", "semi")
    )


def histories(ratings: DataFrame, destinations: DataFrame) -> DataFrame:
    """Rank each traveler's ratings of catalog destinations, highest first, and add their names."""
    rating = F.nanvl("rating", F.lit(None).cast("double")).alias("rating")
    cleaned = ratings.select("user_id", "dest_id", rating)
    # Names can be long, so they are joined after the sort.
    in_catalog = joins.lookup_join(
        cleaned, destinations.select("dest_id"), "dest_id", "semi"
    )
    order_by = [F.desc_nulls_last("rating"), "dest_id"]
    ranked = ranking.add_row_number_per_id(in_catalog, order_by, "rank", "user_id")
    ranked = ranked.select("user_id", F.col("rank").cast("int"), "dest_id", "rating")
    return catalog.attach_names(ranked, destinations)


def rating_profiles(valid_ratings: DataFrame) -> DataFrame:
    """Compute each traveler's counts, mean rating, expected rating and favorite destination.

    The expected rating averages the destinations' overall means across the traveler's ratings.
    """
    dest_means = sizing.stage_unless_small(
        valid_ratings.groupBy("dest_id").agg(F.avg("rating").alias("expected"))
    )
    pair_stats = valid_ratings.groupBy("user_id", "dest_id").agg(
        F.count("*").alias("rows"),
        F.sum("rating").alias("total"),
        F.max("rating").alias("best"),
    )
    num_ratings = F.sum("rows")
    return (
        joins.lookup_join(pair_stats, dest_means, "dest_id", like=valid_ratings)
        .groupBy("user_id")
        .agg(
            num_ratings.alias("num_ratings"),
            F.count("*").alias("num_destinations"),
            (F.sum("total") / num_ratings).alias("mean_rating"),
            (F.sum(F.col("expected") * F.col("rows")) / num_ratings).alias(
                "expected_rating"
            ),
            F.min(F.struct(-F.col("best"), "dest_id")).dest_id.alias(
                "favorite_dest_id"
            ),
        )
    )


def inferred_preferences(valid_ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each traveler's two highest-rated categories with their mean ratings."""
    category_means = (
        joins.lookup_join(valid_ratings, tags, "dest_id")
        .groupBy("user_id", "category")
        .agg(rounded_mean().alias("mean"), F.count("*").alias("rows"))
    )
    order_by = [F.desc("mean"), F.desc("rows"), "category"]
    top_categories = ranking.top_per_group(category_means, ["user_id"], order_by, 2)

    def get_value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(col_name)))

    return top_categories.groupBy("user_id").agg(
        get_value_at_rank(1, "category").alias("primary_category"),
        get_value_at_rank(1, "mean").alias("primary_avg"),
        get_value_at_rank(2, "category").alias("secondary_category"),
        get_value_at_rank(2, "mean").alias("secondary_avg"),
    )


def tier_ratings(
    valid_ratings: DataFrame, interests: DataFrame, tags: DataFrame
) -> DataFrame:
    """Aggregate ratings by the traveler's stated primary category and the destination's tier."""
    stated_interests = interests.filter(F.col("primary_category").isNotNull())
    with_interests = joins.lookup_join(valid_ratings, stated_interests, "user_id")
    tagged = joins.lookup_join(
        with_interests,
        catalog.collect_categories(tags),
        "dest_id",
        "left",
        like=valid_ratings,
    )
    is_in_range = F.col("rating").between(
        tiers.min_expected_rating("tier"), tiers.max_expected_rating("tier")
    )
    return (
        tagged.withColumn("tier", tiers.tier())
        .groupBy("primary_category", "tier")
        .agg(
            F.count("*").alias("num_ratings"),
            rounded_mean().alias("avg_rating"),
            F.count_if(is_in_range).alias("num_in_range"),
        )
    )

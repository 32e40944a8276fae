"""Popularity rankings and rating statistics for destinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.ratings import MIN_SUPPORT, finite_rating, rounded_mean
from roamrank.operators import joins, ranking
from roamrank.sources import scratch


def most_rated(
    ratings: DataFrame, destinations: DataFrame, n: int = 10, weight: Column | int = 1
) -> DataFrame:
    """Return the ``n`` most-rated catalog destinations. Each row counts as ``weight`` ratings."""
    counts = ratings.groupBy("dest_id").agg(F.sum(F.lit(weight)).alias("num_ratings"))
    return top_by_count(in_catalog(counts, destinations), n)


def highest_rated(
    ratings: DataFrame,
    destinations: DataFrame,
    n: int = 10,
    min_ratings: int = MIN_SUPPORT,
    weight: Column | int = 1,
) -> DataFrame:
    """Return the top ``n`` catalog destinations by mean rating. Input rows need not be valid."""
    means = mean_ratings(ratings.withColumn("rating", finite_rating()), weight)
    return top_by_mean(in_catalog(means, destinations), n, min_ratings)


def in_catalog(dest_stats: DataFrame, destinations: DataFrame) -> DataFrame:
    """Inner-join per-destination rows to the catalog, adding ``name``."""
    return destinations.select("dest_id", "name").join(dest_stats, "dest_id")


def top_by_count(dest_stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` destinations by ``num_ratings``."""
    return ranking.top_overall(dest_stats, [F.desc("num_ratings"), "dest_id"], n)


def top_by_mean(
    dest_stats: DataFrame, n: int = 10, min_ratings: int = MIN_SUPPORT
) -> DataFrame:
    """Return the top ``n`` by ``avg_rating`` among destinations with at least ``min_ratings``."""
    eligible = dest_stats.filter(F.col("num_ratings") >= min_ratings)
    return ranking.top_overall(
        eligible, [F.desc_nulls_last("avg_rating"), "dest_id"], n
    )


def mean_ratings(valid_ratings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Compute ``avg_rating`` and ``num_ratings`` per destination. Supports streaming input."""
    return valid_ratings.groupBy("dest_id").agg(
        rounded_mean(weight).alias("avg_rating"),
        F.sum(F.lit(weight)).alias("num_ratings"),
    )


def filter_by_min_ratings(
    valid_ratings: DataFrame, destinations: DataFrame, min_ratings: int = MIN_SUPPORT
) -> DataFrame:
    """Return the name, mean and count of catalog destinations with at least ``min_ratings``."""
    return in_catalog(
        mean_ratings(valid_ratings).filter(F.col("num_ratings") >= min_ratings),
        destinations,
    )


def top_per_category(
    valid_ratings: DataFrame,
    destinations: DataFrame,
    tags: DataFrame,
    n: int = 10,
    min_ratings: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the ``n`` highest-rated destinations in each category."""
    eligible = filter_by_min_ratings(valid_ratings, destinations, min_ratings).join(
        tags, "dest_id"
    )
    top_n = ranking.top_per_group(
        eligible, ["category"], [F.desc("avg_rating"), "dest_id"], n
    )
    return top_n.select(
        "category", "rank", "dest_id", "name", "avg_rating", "num_ratings"
    )


def scorecard(valid_ratings: DataFrame, destinations: DataFrame) -> DataFrame:
    """Compute counts, mean, exact median and standard deviation for every catalog destination."""
    moments = valid_ratings.groupBy("dest_id").agg(
        F.count("*").alias("num_ratings"),
        rounded_mean().alias("avg_rating"),
        F.round(F.stddev_pop("rating"), 6).alias("stddev_rating"),
    )
    user_counts = valid_ratings.groupBy("dest_id").agg(
        F.count_distinct("user_id").alias("num_users")
    )

    # Compute the median from a histogram so that no task holds all of a destination's ratings.
    histogram = valid_ratings.groupBy("dest_id", "rating").agg(
        F.count("*").alias("rows")
    )
    cum_histogram = ranking.running_totals(
        histogram, ["rating"], {"through": F.col("rows")}, ["dest_id"]
    )
    total = F.col("num_ratings")
    cum_count = F.col("through")
    is_median_bin = (2 * cum_count >= total) & (
        2 * (cum_count - F.col("rows")) <= total
    )
    dest_stats = (
        cum_histogram.join(moments, "dest_id")
        .filter(is_median_bin)
        .groupBy(*moments.columns)
        .agg(F.avg("rating").alias("median_rating"))
    )
    metric_cols = (
        "num_ratings",
        "num_users",
        "avg_rating",
        "median_rating",
        "stddev_rating",
    )
    return (
        destinations.join(dest_stats, "dest_id", "left")
        .join(user_counts, "dest_id", "left")
        .fillna(0, ["num_ratings", "num_users"])
        .select("dest_id", "name", *metric_cols)
    )


def long_tail(valid_ratings: DataFrame) -> DataFrame:
    """Rank destinations by popularity, with the cumulative share of pairs and user coverage.

    A user is first covered by their most popular destination. Attributing them only to that
    destination turns the cumulative distinct user count into a plain running sum.
    """
    counts = scratch.stage(
        valid_ratings.groupBy("dest_id").agg(
            F.count_distinct("user_id").alias("num_users")
        )
    )
    popularity_key = F.struct(-F.col("num_users"), "dest_id")
    new_user_counts = (
        joins.lookup_join(valid_ratings.select("user_id", "dest_id"), counts, "dest_id")
        .groupBy("user_id")
        .agg(F.min(popularity_key).dest_id.alias("dest_id"))
        .groupBy("dest_id")
        .agg(F.count("*").alias("new_users"))
    )
    totals = ranking.running_totals(
        counts.join(new_user_counts, "dest_id", "left"),
        [F.desc("num_users"), "dest_id"],
        {
            "rank": F.lit(1),
            "pairs": F.col("num_users"),
            "users_covered": F.zeroifnull("new_users"),
        },
    )
    return totals.select(
        "dest_id",
        F.col("rank").cast("int"),
        "num_users",
        (F.col("pairs") / counts.agg(F.sum("num_users")).scalar()).alias(
            "cumulative_share"
        ),
        "users_covered",
    )

"""Synthetic ratings with known preferences, for load tests and for checking that a model learns.

Every random value is a hash of the seed and the relevant ids, so the output is deterministic
across clusters and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions import tiers
from roamrank.functions.hashing import SEED, draw, uniform
from roamrank.operators import catalog, joins, ranking, sizing
from roamrank.sources import scratch

# Minimum and maximum number of destinations sampled per traveler.
DESTINATIONS_PER_TRAVELER = (10, 22)

_SECOND_TAG_FRACTION = 0.15


def generate_catalog(
    spark: SparkSession, size: int, num_categories: int = 5, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Generate placeholder destinations 1 to ``size`` and their tags. Some have two categories."""
    ids = spark.range(1, size + 1).toDF("dest_id")
    dest_id = F.col("dest_id")
    has_second_tag = uniform("tagged twice", dest_id, seed=seed) < _SECOND_TAG_FRACTION
    second_tag = F.when(
        has_second_tag, draw("tag", dest_id, below=num_categories, seed=seed)
    )
    category_ids = F.array_distinct(
        F.array_compact(F.array(dest_id % num_categories, second_tag))
    )
    tags = ids.withColumn("number", F.explode(category_ids))
    return (
        ids.withColumn("name", F.format_string("Destination %d", dest_id)),
        tags.select(
            dest_id, F.format_string("category %d", "number").alias("category")
        ),
    )


def assign_preferences(
    travelers: DataFrame, tags: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample a ``primary_category`` and a different ``secondary_category`` for each traveler.

    Both are uniform over the categories in ``tags``, and null if there are too few categories.
    """
    categories, num_categories = _with_index(
        tags.select("category").distinct(), "category"
    )
    primary = draw("primary", "user_id", below=max(num_categories, 1), seed=seed)
    raw_secondary = draw(
        "secondary", "user_id", below=max(num_categories - 1, 1), seed=seed
    )
    secondary = raw_secondary + (raw_secondary >= primary).cast("int")
    sampled = travelers.select(
        "user_id", primary.alias("primary"), secondary.alias("secondary")
    )
    for key in ("primary", "secondary"):
        sampled = joins.lookup_join(
            sampled, categories.toDF(key, f"{key}_category"), key, "left"
        )
    return sampled.select("user_id", "primary_category", "secondary_category")


def sample_destinations(
    travelers: DataFrame,
    destinations: DataFrame,
    per_traveler: tuple[int, int] = DESTINATIONS_PER_TRAVELER,
    seed: int = SEED,
) -> DataFrame:
    """Sample destinations uniformly without replacement per traveler, adding ``dest_id, draw_no``.

    Floyd's algorithm needs one random draw per sampled destination, so the cost is independent of
    the catalog size.
    """
    min_count, max_count = per_traveler
    if not 1 <= min_count <= max_count:
        raise ValueError(f"Not a range of sample sizes: {per_traveler}")
    indexed, catalog_size = _with_index(destinations, "dest_id")
    target_count = min_count + draw(
        "count", "user_id", below=max_count - min_count + 1, seed=seed
    )
    sample_size = F.least(target_count, F.lit(catalog_size)).cast("int")

    # The inclusive upper bound grows by one per draw. A duplicate is replaced by that bound.
    first_bound = catalog_size - F.col("_count")
    bounds = [first_bound + step for step in range(max_count)]
    candidates = [
        draw("destination", "user_id", bound, below=bound + 1, seed=seed)
        for bound in bounds
    ]

    def append_unique(acc: Column, index: Column) -> Column:
        bound = first_bound + F.size(acc)
        return F.array_append(
            acc, F.when(F.array_contains(acc, index), bound).otherwise(index)
        )

    # F.aggregate runs without codegen, so apply it only to the few travelers with duplicate draws.
    all_distinct = F.size(F.array_distinct("_tries")) == F.col("_count")
    resolved_indices = F.aggregate(
        "_tries", F.array().cast("array<bigint>"), append_unique
    )
    sampled_indices = F.when(all_distinct, F.col("_tries")).otherwise(resolved_indices)
    samples = (
        sizing.repartition_for_compute(travelers, "user_id")
        .withColumn("_count", sample_size)
        .withColumn("_tries", F.slice(F.array(*candidates), 1, F.col("_count")))
        .select(
            *travelers.columns, F.posexplode(sampled_indices).alias("place", "index")
        )
    )
    return samples.join(indexed, "index").select(
        *travelers.columns, "dest_id", (F.col("place") + 1).alias("draw_no")
    )


def assign_ratings(visits: DataFrame, tags: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample a one-decimal rating from each visit's tier range. Needs ids and both preferences."""
    tagged = visits.join(catalog.collect_categories(tags), "dest_id", "left")
    low = tiers.min_expected_rating("tier")
    high = tiers.max_expected_rating("tier")
    rating = low + (high - low) * uniform("rating", "user_id", "dest_id", seed=seed)
    rated = tagged.withColumn("tier", tiers.tier()).withColumn(
        "rating", F.rint(rating * 10) / 10
    )
    return rated.select("user_id", "dest_id", "rating")


def generate_ratings(
    travelers: DataFrame,
    destinations: DataFrame,
    tags: DataFrame,
    per_traveler: tuple[int, int] = DESTINATIONS_PER_TRAVELER,
    seed: int = SEED,
) -> DataFrame:
    """Generate ratings for sampled destinations based on :func:`assign_preferences`."""
    preferences = assign_preferences(
        sizing.repartition_for_compute(travelers, "user_id"), tags, seed
    )
    return assign_ratings(
        sample_destinations(preferences, destinations, per_traveler, seed), tags, seed
    )


def _with_index(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return ``index, key`` rows with a 0-based index in key order, and the row count."""
    positions = ranking.numbered(df.select(key), [key], "position")
    indexed = scratch.stage(
        positions.select((F.col("position") - 1).alias("index"), key)
    )
    return indexed, indexed.count()

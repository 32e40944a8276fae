"""Cold-start recommendations for travelers who are not yet in any model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.operators import joins, ranking, sizing
from roamrank.operators.recommend import DEFAULT_NUM_RECS
from roamrank.sources import scratch

# Sentinel category for the overall ranking. Cleaned categories are never empty, so none collides.
_OVERALL_CATEGORY = ""


def recommend_top_rated(
    interests: DataFrame,
    candidates: DataFrame,
    tags: DataFrame,
    seen: DataFrame,
    n: int = DEFAULT_NUM_RECS,
) -> DataFrame:
    """Return each traveler's top ``n`` unseen ``candidates``, with primary category matches first.

    Candidates are ranked by ``avg_rating`` once overall and once per category. A traveler who has
    seen ``h`` of them needs only the top ``n + h`` entries of the overall and primary category
    rankings, so the cost scales with history size rather than with travelers times destinations.
    """
    avg_ratings = candidates.select("dest_id", "avg_rating")
    categorized = avg_ratings.join(tags, "dest_id").union(
        avg_ratings.withColumn("category", F.lit(_OVERALL_CATEGORY))
    )
    order = [F.desc("avg_rating"), "dest_id"]
    rankings = scratch.stage(
        ranking.numbered(categorized, order, "place", ["category"])
    )

    seen_pairs = seen.select("user_id", "dest_id")
    seen_candidates = joins.lookup_join(
        seen_pairs, rankings.select("dest_id"), "dest_id", "semi"
    )
    excluded_pairs = joins.lookup_join(
        seen_candidates, interests.select("user_id"), "user_id", like=seen_pairs
    ).distinct()
    seen_counts = excluded_pairs.groupBy("user_id").agg(F.count("*").alias("visits"))
    lookup_keys = (
        sizing.repartition_for_compute(interests, "user_id")
        .join(seen_counts, "user_id", "left")
        .withColumn(
            "category", F.explode(F.array("primary_category", F.lit(_OVERALL_CATEGORY)))
        )
        .filter(F.col("category").isNotNull())
        .withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.zeroifnull("visits") + n))
        )
        .select("user_id", "category", "place")
    )
    unseen_candidates = (
        joins.lookup_join(lookup_keys, rankings, ["place", "category"])
        .groupBy("user_id", "dest_id")
        .agg(
            F.max("avg_rating").alias("avg_rating"),
            F.bool_or(F.col("category") != _OVERALL_CATEGORY).alias("matches_interest"),
        )
        .join(excluded_pairs, ["user_id", "dest_id"], "anti")
    )
    recs = ranking.top_per_group(
        unseen_candidates, ["user_id"], [F.desc("matches_interest"), *order], n
    )
    return recs.select("user_id", "rank", "dest_id", "avg_rating", "matches_interest")

"""Jobs that analyze destination categories and traveler preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import catalog, interests, popularity, segments, travelers
from roamrank.plans import sql_parts as sql
from roamrank.sources.tables import Tables


def destination_category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a sorted array of normalized categories to each catalog destination.

    Tags are trimmed, lowercased and deduplicated, and empty tags are dropped. An untagged
    destination gets an empty array.

    Returns one row per destination: ``dest_id, name, categories``.
    """
    tables = Tables(spark, data_dir)
    tags = catalog.clean_tags(tables["destination_categories"])
    return catalog.with_categories(tables["destinations"], tags)


DESTINATION_CATEGORY_LISTS_SQL = f"""
WITH {sql.TAGS}
SELECT dest_id, name,
       coalesce(list(category ORDER BY category) FILTER (category IS NOT NULL), []) AS categories
FROM destinations LEFT JOIN tags USING (dest_id)
GROUP BY dest_id, name
"""


def top_destinations_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten destinations per category, among those with at least five valid ratings.

    A catalog destination is ranked in each of its categories by mean rating, to two decimals.

    Returns one row per category and rank: ``category, rank, dest_id, name, avg_rating,
    num_ratings``.
    """
    tables = Tables(spark, data_dir)
    tags = catalog.clean_tags(tables["destination_categories"])
    return popularity.top_per_category(
        tables.valid_ratings(), tables["destinations"], tags
    )


TOP_DESTINATIONS_PER_CATEGORY_SQL = f"""
WITH {sql.VALID}, {sql.TAGS},
means AS (
    SELECT dest_id, {sql.rounded_mean()} AS avg_rating, count(*) AS num_ratings
    FROM valid
    GROUP BY dest_id
    HAVING num_ratings >= 5
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY avg_rating DESC, dest_id)::INT AS rank,
       dest_id, name, avg_rating, num_ratings
FROM means JOIN destinations USING (dest_id) JOIN tags USING (dest_id)
QUALIFY rank <= 10
"""


def infer_traveler_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each traveler's primary and secondary category from their mean ratings.

    Ties are broken by the higher rating count, then by category name. The secondary category is
    null for a traveler who has rated only one category.

    Returns one row per traveler who rated a tagged destination: ``user_id, primary_category,
    primary_avg, secondary_category, secondary_avg``.
    """
    tables = Tables(spark, data_dir)
    tags = catalog.clean_tags(tables["destination_categories"])
    return travelers.inferred_preferences(tables.valid_ratings(), tags)


INFER_TRAVELER_PREFERENCES_SQL = f"""
WITH {sql.VALID}, {sql.TAGS},
means AS (
    SELECT user_id, category, {sql.rounded_mean()} AS mean, count(*) AS n
    FROM valid JOIN tags USING (dest_id)
    GROUP BY user_id, category
),
ordered AS (
    SELECT user_id, list(means ORDER BY mean DESC, n DESC, category) AS best
    FROM means
    GROUP BY user_id
)
SELECT user_id, best[1].category AS primary_category, best[1].mean AS primary_avg,
       best[2].category AS secondary_category, best[2].mean AS secondary_avg
FROM ordered
"""


def preference_tier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by tier to check whether travelers rate their stated interests higher.

    A valid rating's tier is ``primary``, ``secondary`` or ``other``, by the first stated interest
    that its destination matches. The expected ranges are 3.5 to 5, 2.5 to 4.5 and 1 to 4.

    Returns one row per primary interest and tier: ``primary_category, tier, num_ratings,
    avg_rating, num_in_range``.
    """
    tables = Tables(spark, data_dir)
    return travelers.tier_ratings(
        tables.valid_ratings(),
        catalog.clean_interests(tables["travelers"]),
        catalog.clean_tags(tables["destination_categories"]),
    )


PREFERENCE_TIER_RATINGS_SQL = f"""
WITH {sql.VALID}, {sql.TAGS}, {sql.INTERESTS},
tiered AS (
    SELECT primary_category, rating,
           CASE WHEN p.dest_id IS NOT NULL THEN 'primary'
                WHEN s.dest_id IS NOT NULL THEN 'secondary'
                ELSE 'other' END AS tier
    FROM valid v JOIN interests USING (user_id)
    LEFT JOIN tags p ON p.dest_id = v.dest_id AND p.category = primary_category
    LEFT JOIN tags s ON s.dest_id = v.dest_id AND s.category = secondary_category
    WHERE primary_category IS NOT NULL
)
SELECT primary_category, tier, count(*) AS num_ratings, {sql.rounded_mean()} AS avg_rating,
       count(*) FILTER (CASE tier WHEN 'primary' THEN rating BETWEEN 3.5 AND 5
                                  WHEN 'secondary' THEN rating BETWEEN 2.5 AND 4.5
                                  ELSE rating BETWEEN 1 AND 4 END) AS num_in_range
FROM tiered
GROUP BY primary_category, tier
"""


def predict_primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on travelers' ratings to impute missing primary interests.

    Stated interests are the labels. 20% of the labeled rows are held out as ``test``, so they can
    be used to estimate prediction accuracy for the ``unlabeled`` rows.

    Returns one row per traveler with a valid rating: ``user_id, split, label, predicted_category``.
    """
    tables = Tables(spark, data_dir)
    return interests.predict_interests(
        tables.valid_ratings(),
        catalog.clean_interests(tables["travelers"]),
        catalog.clean_tags(tables["destination_categories"]),
    )


def traveler_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster travelers into five segments by their stored factor vectors.

    Segments are numbered from 0 in order of their lowest traveler id. ``distance`` is measured to
    the segment's centroid, so it is smallest for the most representative members.

    Returns one row per traveler with a factor vector: ``user_id, segment, distance``.
    """
    model = Tables(spark, data_dir).stored_model(model_dir)
    return segments.segment_travelers(model.users, model.rank)

"""Jobs that generate predictions and recommendations from the stored model.

A score is the unclipped dot product of a traveler's and a destination's factor vectors. Ties are
broken by the lower id. A destination counts as seen if any rating row exists for the pair.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import (
    allocation,
    approximate,
    catalog,
    cold_start,
    evaluation,
    popularity,
    recommend,
    travelers,
)
from roamrank.plans import sql_parts as sql
from roamrank.plans.exploration import TRAVELER_HISTORIES_SQL
from roamrank.sources.outputs import output_table
from roamrank.sources.tables import Tables


def score_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every rating row whose traveler and destination both have stored factor vectors.

    The rating itself may be null or out of range, so this can also score arbitrary pairs.

    Returns one row per scored rating: ``user_id, dest_id, rating, prediction``.
    """
    tables = Tables(spark, data_dir)
    ratings = tables["ratings"].select("user_id", "dest_id", "rating")
    return evaluation.predict(tables.stored_model(model_dir), ratings)


SCORE_RATINGS_SQL = f"""
WITH {sql.predicted("ratings")}
SELECT user_id, dest_id, rating, prediction FROM predicted WHERE prediction IS NOT NULL
"""


def recommend_all_nested(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Collect each traveler's top five destinations, including seen ones, into an ordered array.

    The nested schema suits a key-value store. Each element is a struct of ``dest_id`` and
    ``rating``, which holds the unrounded score.

    Returns one row per traveler with a factor vector: ``user_id, recommendations``.
    """
    return recommend.top_lists(Tables(spark, data_dir).stored_model(model_dir))


RECOMMEND_ALL_NESTED_SQL = f"""
WITH {sql.SCORES}, {sql.top_five("scores")}
SELECT user_id, list(struct_pack(dest_id, rating := score) ORDER BY rank) AS recommendations
FROM top
GROUP BY user_id
"""


def named_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``recommendations`` with each traveler's top five destinations and their names.

    Seen destinations are included. A destination missing from the catalog leaves a gap in the
    ranks. The overwrite is atomic: readers see the old table until the new one is complete.

    Returns one row per recommendation: ``user_id, rank, dest_id, name, predicted_rating``.
    """
    tables = Tables(spark, data_dir)
    recs = recommend.recommend_with_names(
        tables.stored_model(model_dir), tables["destinations"]
    )
    return output_table(spark, out_dir, "recommendations").replace(recs)


NAMED_RECOMMENDATIONS_SQL = f"""
WITH {sql.SCORES}, {sql.top_five("scores")}
SELECT user_id, rank, dest_id, name, round(score, 2) AS predicted_rating
FROM top JOIN destinations USING (dest_id)
"""


def approx_recommend_all(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Approximate each traveler's top five by pruning destinations unlikely to rank highly.

    Scores are exact. About 97% or more of the recommendations also appear in the exact top five.

    Returns one row per recommendation: ``user_id, rank, dest_id, score``.
    """
    model = Tables(spark, data_dir).stored_model(model_dir)
    return recommend.top_scores(approximate.prune_destinations(model))


def recommend_for_requested(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend the top N destinations per requesting traveler, using their largest ``num_recs``.

    A null ``num_recs`` defaults to five, and a value below 1 yields no rows. Seen destinations are
    included. Travelers without a factor vector are handled by ``cold_start_recommendations``.

    Returns one row per recommendation: ``user_id, rank, dest_id, predicted_rating``.
    """
    tables = Tables(spark, data_dir)
    recs = recommend.recommend_for_requests(
        tables.stored_model(model_dir), tables["plan_requests"]
    )
    return recommend.format_scores(recs)


RECOMMEND_FOR_REQUESTED_SQL = f"""
WITH {sql.SCORES},
wanted AS (SELECT user_id, max(coalesce(num_recs, 5)) AS n FROM plan_requests GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id)::INT AS rank,
       dest_id, round(score, 2) AS predicted_rating
FROM scores JOIN wanted USING (user_id)
QUALIFY rank <= n
"""


def unseen_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend each traveler's top five unseen destinations.

    Regardless of history length, a list is shorter only if fewer than five destinations are unseen.

    Returns one row per recommendation: ``user_id, rank, dest_id, predicted_rating``.
    """
    tables = Tables(spark, data_dir)
    recs = recommend.top_scores(tables.stored_model(model_dir), seen=tables["ratings"])
    return recommend.format_scores(recs)


UNSEEN_RECOMMENDATIONS_SQL = f"""
WITH {sql.SCORES}, {sql.UNSEEN}, {sql.top_five("unseen")}
SELECT user_id, rank, dest_id, round(score, 2) AS predicted_rating FROM top
"""


def traveler_plans(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build each requesting traveler's plan: full rating history and five named recommendations.

    Only travelers with a rating get a plan. ``value`` is their rating in the ``history`` section
    and the rounded score in ``suggestion``, which may repeat destinations from the history.

    Returns one row per plan entry: ``user_id, section, rank, dest_id, name, value``.
    """
    tables = Tables(spark, data_dir)
    history = travelers.get_requested_ratings(
        tables["plan_requests"], tables["ratings"]
    )
    return recommend.build_plans(
        tables.stored_model(model_dir), history, tables["destinations"]
    )


TRAVELER_PLANS_SQL = f"""
SELECT user_id, 'history' AS section, rank, dest_id, name, rating AS value
FROM ({TRAVELER_HISTORIES_SQL})
UNION ALL
SELECT user_id, 'suggestion', rank, dest_id, name, predicted_rating
FROM ({NAMED_RECOMMENDATIONS_SQL})
SEMI JOIN plan_requests USING (user_id)
SEMI JOIN ratings USING (user_id)
"""


def unseen_traveler_plans(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build the same plans as ``traveler_plans``, recommending only unseen destinations.

    Returns one row per plan entry: ``user_id, section, rank, dest_id, name, value``.
    """
    tables = Tables(spark, data_dir)
    history = travelers.get_requested_ratings(
        tables["plan_requests"], tables["ratings"]
    )
    model = tables.stored_model(model_dir)
    return recommend.build_plans(
        model, history, tables["destinations"], exclude_seen=True
    )


UNSEEN_TRAVELER_PLANS_SQL = f"""
SELECT user_id, 'history' AS section, rank, dest_id, name, rating AS value
FROM ({TRAVELER_HISTORIES_SQL})
UNION ALL
SELECT user_id, 'suggestion', rank, dest_id, name, predicted_rating
FROM ({UNSEEN_RECOMMENDATIONS_SQL})
JOIN destinations USING (dest_id)
SEMI JOIN plan_requests USING (user_id)
SEMI JOIN ratings USING (user_id)
"""


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend top-rated unseen destinations to travelers without a factor vector.

    This is the fallback until the next model update. Candidates are catalog destinations with at
    least five valid ratings. Those matching the traveler's stated primary interest rank first.

    Returns one row per recommendation: ``user_id, rank, dest_id, avg_rating, matches_interest``.
    """
    tables = Tables(spark, data_dir)
    cold_users = tables["travelers"].join(
        tables.stored_model(model_dir).users, "user_id", "anti"
    )
    return cold_start.recommend_top_rated(
        catalog.clean_interests(cold_users),
        popularity.filter_by_min_ratings(
            tables.valid_ratings(), tables["destinations"]
        ),
        catalog.clean_tags(tables["destination_categories"]),
        seen=tables["ratings"],
    )


COLD_START_RECOMMENDATIONS_SQL = f"""
WITH {sql.VALID}, {sql.TAGS}, {sql.INTERESTS},
candidates AS (
    SELECT dest_id, {sql.rounded_mean()} AS avg_rating
    FROM valid SEMI JOIN destinations USING (dest_id)
    GROUP BY dest_id
    HAVING count(*) >= 5
),
offers AS (
    SELECT user_id, primary_category AS category, dest_id, avg_rating
    FROM (FROM interests ANTI JOIN user_factors USING (user_id)), candidates
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY tags.dest_id IS NULL, avg_rating DESC, offers.dest_id
       )::INT AS rank,
       offers.dest_id, avg_rating, tags.dest_id IS NOT NULL AS matches_interest
FROM offers ANTI JOIN ratings USING (user_id, dest_id) LEFT JOIN tags USING (dest_id, category)
QUALIFY rank <= 5
"""


def best_pick_per_category(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend each traveler's highest-scoring unseen destination in each category.

    This adds diversity, as an overall top five tends to come from one category. A destination in
    two categories can be selected for both.

    Returns one row per traveler and category: ``user_id, category, dest_id, predicted_rating``.
    """
    tables = Tables(spark, data_dir)
    tags = catalog.clean_tags(tables["destination_categories"])
    model = tables.stored_model(model_dir)
    recs = recommend.best_per_category(model, tags, seen=tables["ratings"])
    return recommend.format_scores(recs).drop("rank")


BEST_PICK_PER_CATEGORY_SQL = f"""
WITH {sql.SCORES}, {sql.UNSEEN}, {sql.TAGS}
SELECT user_id, category, dest_id, round(score, 2) AS predicted_rating
FROM unseen JOIN tags USING (dest_id)
QUALIFY row_number() OVER (PARTITION BY user_id, category ORDER BY score DESC, dest_id) = 1
"""


def allocate_limited_offers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Allocate one unseen catalog destination per traveler, capping each at 1% of travelers.

    Pairs are assigned greedily by descending score, so a traveler misses a better destination only
    if higher-scoring travelers filled it. ``choice_rank`` is the offer's rank for that traveler.

    Returns one row per traveler with an offer: ``user_id, dest_id, score, choice_rank``.
    """
    tables = Tables(spark, data_dir)
    model = tables.stored_model(model_dir)
    catalog_factors = model.destinations.join(tables["destinations"], "dest_id", "semi")
    capacity = max(math.ceil(model.users.count() / 100), 1)
    offers = allocation.allocate(
        replace(model, destinations=catalog_factors), tables["ratings"], capacity
    )
    return offers.select(
        "user_id", "dest_id", "score", offers["rank"].alias("choice_rank")
    )


def destination_audiences(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """For each destination, select the 100 highest-scoring travelers who have not seen it.

    This is the target audience for promoting it. A traveler may be in any number of audiences.

    Returns one row per audience member: ``dest_id, rank, user_id, predicted_rating``.
    """
    tables = Tables(spark, data_dir)
    audiences = recommend.top_travelers_per_destination(
        tables.stored_model(model_dir), seen=tables["ratings"]
    )
    return recommend.format_scores(audiences)


DESTINATION_AUDIENCES_SQL = f"""
WITH {sql.SCORES}, {sql.UNSEEN}
SELECT dest_id, row_number() OVER (PARTITION BY dest_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, round(score, 2) AS predicted_rating
FROM unseen
QUALIFY rank <= 100
"""


def similar_destinations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find each destination's five nearest neighbors by cosine similarity of the factor vectors.

    These serve as alternatives to a fully booked destination. Zero vectors are excluded because
    their cosine similarity is undefined.

    Returns one row per neighbor: ``dest_id, rank, similar_dest_id, similarity``.
    """
    return recommend.similar_destinations(
        Tables(spark, data_dir).stored_model(model_dir)
    )


_COSINES_CTE = """vectors AS (
    SELECT dest_id, features::DOUBLE[] AS v FROM dest_factors WHERE list_dot_product(v, v) > 0
),
cosines AS (
    SELECT a.dest_id, b.dest_id AS other_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a, vectors b
)"""

SIMILAR_DESTINATIONS_SQL = f"""
WITH {_COSINES_CTE}
SELECT dest_id,
       row_number() OVER (
           PARTITION BY dest_id ORDER BY round(similarity, 9) DESC, other_id
       )::INT AS rank,
       other_id AS similar_dest_id, similarity
FROM cosines
WHERE other_id <> dest_id
QUALIFY rank <= 5
"""


def approx_similar_travelers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find each traveler's five approximate nearest neighbors without an all-pairs comparison.

    Distances are exact Euclidean distances between factor vectors. In a few percent of the rows,
    a slightly closer neighbor may have been missed.

    Returns one row per neighbor: ``user_id, rank, similar_user_id, distance``.
    """
    return approximate.find_nearest_travelers(
        Tables(spark, data_dir).stored_model(model_dir).users
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Pair each of a traveler's top five unseen destinations with the most similar one they liked.

    Liked means rated from 3.5 to 5, and factor vectors are compared by cosine similarity. A
    recommendation with no match is kept, with null ``because_dest_id`` and ``similarity``.

    Returns one row per recommendation: ``user_id, rank, dest_id, because_dest_id, similarity``.
    """
    tables = Tables(spark, data_dir)
    return recommend.explained(tables.stored_model(model_dir), tables["ratings"])


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {sql.SCORES}, {sql.UNSEEN}, {sql.top_five("unseen")}, {_COSINES_CTE},
liked AS (SELECT DISTINCT user_id, dest_id AS other_id FROM ratings WHERE rating BETWEEN 3.5 AND 5),
reasons AS (
    SELECT user_id, rank, other_id AS because_dest_id, similarity
    FROM top JOIN liked USING (user_id) JOIN cosines USING (dest_id, other_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, rank ORDER BY round(similarity, 9) DESC, other_id
    ) = 1
)
SELECT user_id, rank, dest_id, because_dest_id, similarity
FROM top LEFT JOIN reasons USING (user_id, rank)
"""

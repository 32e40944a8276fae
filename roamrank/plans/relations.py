"""Co-occurrence, similarity and graph jobs that use only the ratings, with no trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import co_rating, graph, neighborhood
from roamrank.operators.matrix import RatingMatrix
from roamrank.plans import sql_parts as sql
from roamrank.sources.tables import Tables

_OVERLAPS_CTE = f"""{sql.VALID}, {sql.PAIRS},
totals AS (SELECT dest_id, count(*) AS n, sqrt(sum(mean * mean)) AS norm FROM pairs GROUP BY ALL),
shared AS (
    SELECT a.dest_id AS dest_a, b.dest_id AS dest_b, count(*) AS num_both,
           sum(a.mean * b.mean) AS dot
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.dest_id <> b.dest_id
    GROUP BY ALL
    HAVING num_both >= 5
),
related AS (
    SELECT dest_a, dest_b, num_both, a.n AS num_a, b.n AS num_b, dot / (a.norm * b.norm) AS cosine
    FROM shared JOIN totals a ON a.dest_id = dest_a JOIN totals b ON b.dest_id = dest_b
)"""


def co_rated_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination pairs co-rated by at least five travelers and compute their lift.

    This is the basis of "people who went here also went there". A ``lift`` of 1 indicates
    independence. Each traveler counts once per pair, regardless of duplicate ratings.

    Returns one row per pair, lower id first: ``dest_a, dest_b, num_both, num_a, num_b, lift``.
    """
    return co_rating.compute_overlaps(Tables(spark, data_dir).valid_ratings()).drop(
        "cosine"
    )


CO_RATED_DESTINATIONS_SQL = f"""
WITH {_OVERLAPS_CTE}
SELECT dest_a, dest_b, num_both, num_a, num_b,
       num_both * (SELECT count(DISTINCT user_id) FROM pairs) / (num_a * num_b) AS lift
FROM related
WHERE dest_a < dest_b
"""


def destination_rating_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each destination's ten nearest neighbors by cosine similarity of their rating vectors.

    A destination's vector holds each traveler's mean valid rating of it. Neighbors must share at
    least five travelers, so that chance overlaps do not rank highest.

    Returns one row per neighbor: ``dest_id, rank, similar_dest_id, num_both, similarity``.
    """
    return co_rating.find_cosine_neighbors(
        co_rating.compute_overlaps(Tables(spark, data_dir).valid_ratings())
    )


DESTINATION_RATING_SIMILARITY_SQL = f"""
WITH {_OVERLAPS_CTE}
SELECT dest_a AS dest_id,
       row_number() OVER (PARTITION BY dest_a ORDER BY round(cosine, 9) DESC, dest_b)::INT AS rank,
       dest_b AS similar_dest_id, num_both, cosine AS similarity
FROM related
QUALIFY rank <= 10
"""


def neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen destinations per traveler using item-based collaborative filtering.

    An alternative to the factor model that needs no training. Each rated destination adds to the
    scores of its 20 nearest neighbors by Jaccard similarity, contributing that similarity times
    the traveler's mean rating of it.

    Returns one row per recommendation: ``user_id, rank, dest_id, score``.
    """
    tables = Tables(spark, data_dir)
    with RatingMatrix(tables.valid_ratings()) as matrix:
        neighbors = co_rating.find_jaccard_neighbors(co_rating.compute_overlaps(matrix))
        return neighborhood.recommend(tables["ratings"], neighbors, matrix=matrix)


NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {_OVERLAPS_CTE},
neighbors AS (
    SELECT dest_a, dest_b, num_both / (num_a + num_b - num_both) AS similarity
    FROM related
    QUALIFY row_number() OVER (PARTITION BY dest_a ORDER BY similarity DESC, dest_b) <= 20
),
offers AS (
    SELECT user_id, dest_b AS dest_id, sum(similarity * mean) AS score
    FROM pairs JOIN neighbors ON dest_a = pairs.dest_id
    GROUP BY user_id, dest_b
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, dest_id)::INT AS rank,
       dest_id, score
FROM offers ANTI JOIN ratings USING (user_id, dest_id)
QUALIFY rank <= 5
"""


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's 5-core, where every traveler and destination has degree 5 or more.

    Removing one id can drop others below the threshold, so pruning repeats until convergence. The
    remaining travelers and destinations all have enough data to train on.

    Returns one row per pair in the core: ``user_id, dest_id, user_degree, dest_degree``.
    """
    return graph.find_k_core(Tables(spark, data_dir).valid_ratings())


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the traveler-destination rating graph.

    Each valid rating is an edge. No rating links two components, so no model can compare them. A
    component is identified by its lowest destination id.

    Returns one row per traveler and per destination: ``side, id, component_id, num_users,
    num_destinations``.
    """
    return graph.find_connected_components(Tables(spark, data_dir).valid_ratings())

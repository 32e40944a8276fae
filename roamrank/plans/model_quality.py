"""Jobs that evaluate the stored model's predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import evaluation, sketches, splits
from roamrank.plans import sql_parts as sql
from roamrank.sources.tables import Tables


def rmse_against_baselines(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored model and three mean baselines on the same held-out ratings.

    A model is worth its cost only if it outperforms the global, per-destination and per-traveler
    mean training rating. Only test rows that all four predictors can score are used; if there are
    none, the result is empty.

    Returns one row per predictor: ``trial, predictor, num_scored, rmse, mae, band, improved,
    is_best``.
    """
    tables = Tables(spark, data_dir)
    train, test = splits.by_hash(tables.valid_ratings()["user_id", "dest_id", "rating"])
    return evaluation.compare_with_baselines(
        tables.stored_model(model_dir), train, test
    )


RMSE_AGAINST_BASELINES_SQL = f"""
WITH {sql.VALID}, {sql.predicted("valid")},
train AS (FROM valid WHERE bucket < 8000),
guesses AS (
    SELECT rating, unnest([1, 2, 3, 4]) AS trial,
           unnest(['global_mean', 'destination_mean', 'traveler_mean', 'stored_model'])
               AS predictor,
           unnest([(SELECT avg(rating) FROM train), of_destination, of_traveler, prediction])
               AS guess
    FROM predicted
    JOIN (SELECT dest_id, avg(rating) AS of_destination FROM train GROUP BY ALL) USING (dest_id)
    JOIN (SELECT user_id, avg(rating) AS of_traveler FROM train GROUP BY ALL) USING (user_id)
    WHERE bucket >= 8000 AND prediction IS NOT NULL
),
errors AS (
    SELECT trial, predictor, count(*) AS num_scored,
           sqrt(avg((guess - rating) ^ 2)) AS rmse, avg(abs(guess - rating)) AS mae
    FROM guesses
    GROUP BY ALL
)
SELECT *, {sql.band()} AS band,
       rmse < ALL (SELECT rmse FROM errors earlier WHERE earlier.trial < errors.trial) AS improved,
       row_number() OVER (ORDER BY rmse, trial) = 1 AS is_best
FROM errors
"""


def rmse_by_history_length(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's coverage and RMSE by traveler history length.

    Travelers are bucketed by their number of valid ratings, rounded down to a power of two. This
    shows how much history the model needs, which the overall RMSE hides.

    Returns one row per bucket: ``history_floor, num_users, num_ratings, num_scored, rmse, band``.
    """
    tables = Tables(spark, data_dir)
    return evaluation.evaluate_by_history_length(
        tables.stored_model(model_dir), tables.valid_ratings()
    )


RMSE_BY_HISTORY_LENGTH_SQL = f"""
WITH {sql.VALID}, {sql.predicted("valid")}
SELECT (2 ^ floor(log2(n)))::BIGINT AS history_floor, count(DISTINCT user_id) AS num_users,
       count(*) AS num_ratings, count(prediction) AS num_scored,
       sqrt(avg((prediction - rating) ^ 2)) AS rmse, {sql.band()} AS band
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM predicted)
GROUP BY history_floor
"""


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of the stored model's absolute error per destination.

    Covers the valid ratings that the model can score. Each quantile is an observed value with a
    rank error of at most about 0.1%; the count and the maximum are exact.

    Returns one row per destination: ``dest_id, num_scored, p50, p90, p99, max_error``.
    """
    tables = Tables(spark, data_dir)
    predictions = evaluation.predict(
        tables.stored_model(model_dir), tables.valid_ratings()
    )
    return sketches.error_quantiles(predictions)


def ranking_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute ranking metrics for the stored model's top-5 recommendations on the test set.

    A low rating error does not guarantee good rankings. Recommendations exclude training pairs, and
    a destination is relevant if its test rating is at least 3.5. Metrics are averaged over the
    travelers who have both a relevant destination and a factor vector.

    Returns one row: ``num_users, precision_at_5, recall_at_5, hit_rate, ndcg_at_5``.
    """
    tables = Tables(spark, data_dir)
    train, test = splits.by_hash(tables.valid_ratings()["user_id", "dest_id", "rating"])
    return evaluation.compute_ranking_metrics(
        tables.stored_model(model_dir), train, test
    )


RANKING_METRICS_SQL = f"""
WITH {sql.VALID}, {sql.SCORES},
untrained AS (FROM scores ANTI JOIN (FROM valid WHERE bucket < 8000) USING (user_id, dest_id)),
{sql.top_five("untrained")},
relevant AS (SELECT DISTINCT user_id, dest_id FROM valid WHERE bucket >= 8000 AND rating >= 3.5),
per_traveler AS (
    SELECT count(*) AS n, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant SEMI JOIN user_factors USING (user_id) LEFT JOIN top USING (user_id, dest_id)
    GROUP BY user_id
)
SELECT count(*) AS num_users, avg(hits / 5) AS precision_at_5, avg(hits / n) AS recall_at_5,
       avg(least(hits, 1)) AS hit_rate,
       avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least(n, 5))])) AS ndcg_at_5
FROM per_traveler
"""


def recommendation_exposure(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count how often each destination appears in the unfiltered top-5 recommendations.

    Shows whether a few destinations dominate, which are never recommended, and how many
    recommendations are wasted on delisted or already rated destinations.

    Returns one row per destination with a factor vector: ``dest_id, in_catalog, num_lists,
    num_first, num_already_rated``.
    """
    tables = Tables(spark, data_dir)
    model = tables.stored_model(model_dir)
    return evaluation.compute_exposure(model, tables["ratings"], tables["destinations"])


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {sql.SCORES}, {sql.top_five("scores")},
seen AS (SELECT DISTINCT user_id, dest_id, true AS rated FROM ratings)
SELECT dest_id, dest_id IN (SELECT dest_id FROM destinations) AS in_catalog,
       count(rank) AS num_lists, count(*) FILTER (rank = 1) AS num_first,
       count(rated) AS num_already_rated
FROM dest_factors LEFT JOIN top USING (dest_id) LEFT JOIN seen USING (user_id, dest_id)
GROUP BY dest_id
"""

"""Jobs that read an input table as a stream.

Each job processes new files incrementally and returns its result table. Rerunning with the same
``out_dir`` resumes from the checkpoint, even after a crash. If ``every`` is set to a trigger
interval such as ``"1 minute"``, the job keeps running and polls for new files at that interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.model import ALSSettings
from roamrank.operators.vector_search import flatten
from roamrank.plans import sql_parts as sql
from roamrank.sources.outputs import output_root
from roamrank.sources.tables import Tables
from roamrank.streaming import ingest, monitoring, serving


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest uploaded lines as they arrive, quarantine invalid ones and track counts per file.

    Uses the validation rules of ``load_rating_files``. Appends to ``ratings`` and ``quarantine``.

    Returns one row per file: ``file_name, num_good, num_skipped, num_rejected``.
    """
    lines = Tables(spark, data_dir).stream("rating_lines")
    return ingest.ingest_rating_files(lines, output_root(spark, out_dir)).run(every)


STREAM_RATING_FILES_SQL = f"""
WITH {sql.PARSED}
SELECT file_name, count(*) FILTER (status = 'ok') AS num_good,
       count(*) FILTER (status IN ('blank', 'header')) AS num_skipped,
       count(*) - num_good - num_skipped AS num_rejected
FROM parsed
GROUP BY file_name
"""


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest valid rating per traveler and destination as ratings arrive.

    Ratings are ordered by event time, regardless of arrival order. A null ``rated_at`` counts as
    the oldest, and ties are broken by the higher rating. Upserts into ``current_ratings``.

    Returns one row per pair: ``user_id, dest_id, rating, rated_at``.
    """
    ratings = Tables(spark, data_dir).stream("ratings")
    return ingest.current_ratings(ratings, output_root(spark, out_dir)).run(every)


STREAM_CURRENT_RATINGS_SQL = f"""
WITH {sql.VALID}
SELECT user_id, dest_id, rating, rated_at
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY user_id, dest_id ORDER BY rated_at DESC NULLS LAST, rating DESC
) = 1
"""


def stream_destination_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain top-ten leaderboards of the most-rated and highest-rated destinations.

    Only valid ratings of catalog destinations count, and the highest-rated leaderboard requires at
    least five per destination. Overwrites ``boards`` after every micro-batch.

    Returns one row per leaderboard entry: ``board, rank, dest_id, name, num_ratings, avg_rating``.
    """
    tables = Tables(spark, data_dir)
    root = output_root(spark, out_dir)
    return monitoring.leaderboard(
        tables.stream("ratings"), tables["destinations"], root
    ).run(every)


STREAM_DESTINATION_LEADERBOARD_SQL = f"""
WITH {sql.VALID},
totals AS (
    SELECT dest_id, name, count(*) AS num_ratings, {sql.rounded_mean()} AS avg_rating
    FROM valid JOIN destinations USING (dest_id)
    GROUP BY dest_id, name
)
SELECT 'most_rated' AS board, row_number() OVER (ORDER BY num_ratings DESC, dest_id)::INT AS rank, *
FROM totals
QUALIFY rank <= 10
UNION ALL
SELECT 'highest_rated', row_number() OVER (ORDER BY avg_rating DESC, dest_id)::INT AS rank, *
FROM totals
WHERE num_ratings >= 5
QUALIFY rank <= 10
"""


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count and average deduplicated ratings per UTC day and destination, excluding late data.

    Ratings are assigned to days by event time. Those arriving more than 168 hours late are written
    to ``late`` instead, so a day's aggregates in ``daily`` are final after a week.

    Returns one row per day and destination: ``day, dest_id, num_ratings, avg_rating``.
    """
    ratings = Tables(spark, data_dir).stream("ratings")
    daily_stats = monitoring.daily_ratings(ratings, output_root(spark, out_dir)).run(
        every
    )
    return daily_stats.drop("exact_sum")


STREAM_DAILY_RATINGS_SQL = f"""
WITH {sql.VALID},
counted AS (
    SELECT DISTINCT user_id, dest_id, rating, epoch_us(rated_at) AS micros
    FROM valid
    WHERE epoch_us(received_at) - epoch_us(rated_at) <= 168 * 3600 * 1000000::BIGINT
)
SELECT make_timestamp(micros)::DATE AS day, dest_id, count(*) AS num_ratings,
       {sql.rounded_mean()} AS avg_rating
FROM counted
GROUP BY day, dest_id
"""


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor the stored model's weekly coverage and RMSE to detect when it needs retraining.

    Valid ratings are grouped by arrival time into UTC weeks starting on Monday. Overwrites
    ``weekly_error`` after every micro-batch.

    Returns one row per week: ``week_start, num_ratings, num_scored, rmse, band``.
    """
    tables = Tables(spark, data_dir)
    root = output_root(spark, out_dir)
    ratings = tables.stream("ratings")
    model = tables.stored_model(model_dir)
    return monitoring.model_error(ratings, model, root).run(every)


STREAM_MODEL_ERROR_SQL = f"""
WITH {sql.VALID}, {sql.predicted("valid")}
SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
       count(*) AS num_ratings, count(prediction) AS num_scored,
       sqrt(avg((prediction - rating) ^ 2)) AS rmse, {sql.band()} AS band
FROM predicted
GROUP BY week_start
"""


def stream_plan_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serve each request exactly once, with named destinations unseen as of the request time.

    Only ratings received by ``requested_at`` count, so the response is the same even if the request
    arrives late. Only catalog destinations are recommended. Appends to ``answers``.

    Returns one row per recommendation: ``request_id, rank, user_id, dest_id, name,
    predicted_rating``.
    """
    tables = Tables(spark, data_dir)
    job = serving.plan_requests(
        tables.stream("plan_requests"),
        tables.stored_model(model_dir),
        tables["ratings"],
        tables["destinations"],
        output_root(spark, out_dir),
    )
    return job.run(every)


STREAM_PLAN_REQUESTS_SQL = f"""
WITH {sql.SCORES},
offers AS (
    FROM (SELECT DISTINCT * FROM plan_requests)
    JOIN scores USING (user_id)
    JOIN destinations USING (dest_id)
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC, o.dest_id)::INT AS rank,
       o.user_id, o.dest_id, name, round(score, 2) AS predicted_rating
FROM offers o
ANTI JOIN ratings r
    ON r.user_id = o.user_id AND r.dest_id = o.dest_id AND r.received_at <= o.requested_at
QUALIFY rank <= coalesce(num_recs, 5)
"""


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Recompute a traveler's factor vector and top five unseen destinations on each new rating.

    Destination factors stay fixed, so new travelers get recommendations from their first valid
    rating without retraining. Upserts into ``lists``.

    Returns one row per recommendation: ``user_id, rank, dest_id, score``.
    """
    tables = Tables(spark, data_dir)
    model = tables.stored_model(model_dir)
    job = serving.refresh_recommendations(
        tables.stream("ratings"),
        model.destinations,
        ALSSettings(rank=model.rank),
        landed=tables["ratings"],
        out_dir=output_root(spark, out_dir),
    )
    return flatten(job.run(every).drop("batch"))

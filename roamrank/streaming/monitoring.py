"""Streaming jobs that maintain rating and model quality metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import dates
from roamrank.functions.errors import rmse_band, squared_error
from roamrank.functions.ratings import exact_sum, is_valid, mean_from_sum
from roamrank.model import FactorModel
from roamrank.operators import evaluation, popularity
from roamrank.sources import files, scratch
from roamrank.sources.outputs import OutputTable
from roamrank.streaming.job import StreamJob, sum_by_key
from roamrank.streaming.lookup import TravelerLookup

MAX_DELAY_DAYS = 7

# Deduplication key: a redelivered event differs only in received_at.
_RATING_EVENT_COLUMNS = ["user_id", "dest_id", "rating", "rated_at"]

_WEEKLY_SUMS_SCHEMA = (
    "week_start date, num_ratings bigint, num_scored bigint, squared_error double"
)


def leaderboard(
    ratings: DataFrame, destinations: DataFrame, out_dir: str, n: int = 10
) -> StreamJob:
    """Write the most-rated and highest-rated destinations to ``boards`` after every batch.

    The state is one count and one exact sum per destination.
    """
    rating_stats = popularity.mean_ratings(ratings.filter(is_valid()))

    def build_leaderboards(stats_df: DataFrame) -> DataFrame:
        catalog_stats = popularity.in_catalog(stats_df, destinations)
        most_rated = popularity.top_by_count(catalog_stats, n).withColumn(
            "board", F.lit("most_rated")
        )
        highest_rated = popularity.top_by_mean(catalog_stats, n).withColumn(
            "board", F.lit("highest_rated")
        )
        columns = ("board", "rank", "dest_id", "name", "num_ratings", "avg_rating")
        return most_rated.union(highest_rated).select(*columns)

    table = OutputTable(
        ratings.sparkSession,
        files.join(out_dir, "boards"),
        build_leaderboards(rating_stats).schema,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.replace(build_leaderboards(scratch.stage(batch_df)))

    return StreamJob(rating_stats, process_batch, table, out_dir, "complete")


def model_error(ratings: DataFrame, model: FactorModel, out_dir: str) -> StreamJob:
    """Write the model's coverage and RMSE per ``received_at`` week to ``weekly_error``.

    State is kept in ``weekly_sums``, to which each batch appends its counts and squared errors.
    """
    spark = ratings.sparkSession
    valid_df = ratings.filter(is_valid()).drop("rated_at")
    user_lookup = TravelerLookup(model.users)
    sums_folder = files.join(out_dir, "weekly_sums")
    sums_table = OutputTable(
        spark, sums_folder, _WEEKLY_SUMS_SCHEMA, sum_by_key(["week_start"])
    )
    error_table = OutputTable(
        spark,
        files.join(out_dir, "weekly_error"),
        _with_rmse_band(sums_table.read()).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruned_model = replace(model, users=user_lookup.around(batch_df))
        predictions = evaluation.predict(pruned_model, batch_df, keep_cold=True)
        weekly_sums = predictions.groupBy(
            dates.utc_week_start("received_at").alias("week_start")
        ).agg(
            F.count("*").alias("num_ratings"),
            F.count("prediction").alias("num_scored"),
            F.sum(squared_error(F.col("prediction"))).alias("squared_error"),
        )
        sums_table.append(weekly_sums, batch_id)
        error_table.replace(_with_rmse_band(sums_table.read()))

    return StreamJob(valid_df, process_batch, error_table, out_dir)


def daily_ratings(
    ratings: DataFrame, out_dir: str, max_delay_days: int = MAX_DELAY_DAYS
) -> StreamJob:
    """Maintain ``daily`` counts and means per destination, routing overly late rows to ``late``.

    Lateness is the delay from a row's ``rated_at`` to its ``received_at``. A watermark would depend
    on batch boundaries, and a single future timestamp could make it drop valid rows. Events are
    deduplicated against ``counted``, reading only the week partitions present in the batch.
    """
    spark = ratings.sparkSession
    valid_df = ratings.filter(is_valid() & F.col("rated_at").isNotNull())
    is_late = dates.is_later_by("received_at", "rated_at", max_delay_days)
    late_table = OutputTable(spark, files.join(out_dir, "late"), valid_df.schema)
    event_schema = valid_df.select(*_RATING_EVENT_COLUMNS, _week_start()).schema
    dedup_table = OutputTable(
        spark, files.join(out_dir, "counted"), event_schema, partition_by="week"
    )
    daily_table = OutputTable(
        spark,
        files.join(out_dir, "daily"),
        _aggregate_daily(valid_df).schema,
        _merge_daily_totals,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= dedup_table.last_number():
            return
        new_events = scratch.stage(
            batch_df.filter(~is_late)
            .select(*_RATING_EVENT_COLUMNS, _week_start())
            .distinct()
        )
        if dedup_table.paths():
            weeks = [week for week, in new_events.select("week").distinct().collect()]
            new_events = scratch.stage(
                new_events.join(
                    dedup_table.read_partitions(weeks), _RATING_EVENT_COLUMNS, "anti"
                )
            )
        late_table.append(batch_df.filter(is_late), batch_id)
        daily_table.append(_aggregate_daily(new_events), batch_id)
        # Commit the deduplication state last, so a replayed batch finds the same new events.
        dedup_table.append(new_events, batch_id)

    return StreamJob(valid_df, process_batch, daily_table, out_dir)


def _with_rmse_band(weekly_sums: DataFrame) -> DataFrame:
    rmse = F.sqrt(F.try_divide("squared_error", "num_scored"))
    return weekly_sums.withColumns({"rmse": rmse, "band": rmse_band(rmse)}).drop(
        "squared_error"
    )


def _week_start() -> Column:
    """Return the Monday of the UTC week containing ``rated_at``, as days since the Unix epoch."""
    return F.unix_date(dates.utc_week_start("rated_at")).alias("week")


def _aggregate_daily(events: DataFrame) -> DataFrame:
    events_with_day = events.withColumn("day", dates.utc_date("rated_at"))
    return _daily_totals(events_with_day, F.count("*"), exact_sum())


def _merge_daily_totals(parts: DataFrame) -> DataFrame:
    return _daily_totals(parts, F.sum("num_ratings"), F.sum("exact_sum"))


def _daily_totals(df: DataFrame, count_expr: Column, sum_expr: Column) -> DataFrame:
    return df.groupBy("day", "dest_id").agg(
        count_expr.alias("num_ratings"),
        mean_from_sum(sum_expr, count_expr).alias("avg_rating"),
        sum_expr.alias("exact_sum"),
    )

"""Streaming jobs that serve requests and refresh recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions.ratings import is_valid
from roamrank.model import FactorModel, ALSSettings
from roamrank.operators import joins, least_squares, recommend, sizing
from roamrank.operators.exclusions import Exclusions
from roamrank.operators.vector_search import VectorSearch
from roamrank.sources import files, scratch
from roamrank.sources.outputs import OutputTable
from roamrank.streaming.job import StreamJob
from roamrank.streaming.lookup import TravelerLookup

_ANSWERS_SCHEMA = (
    "request_id bigint, rank int, user_id bigint, dest_id bigint, name string, "
    "predicted_rating double"
)
_LISTS_SCHEMA = (
    "user_id bigint, matches array<struct<dest_id:bigint,score:double>>, batch bigint"
)

# Salting a key with less than this fraction of a task's rows is not worth the extra shuffle.
_MIN_HOT_KEY_FRACTION = 1 / 20


def plan_requests(
    requests: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    destinations: DataFrame,
    out_dir: str,
) -> StreamJob:
    """Append to ``answers`` the top destinations each user had not rated as of request time.

    Duplicates can arrive arbitrarily late, so request IDs stay in the state store indefinitely.
    """
    catalog_factors = model.destinations.join(destinations, "dest_id", "semi")
    search = VectorSearch(catalog_factors, model.rank)
    since_col = F.col("received_at").alias("since")
    history_lookup = TravelerLookup(ratings.select("user_id", "dest_id", since_col))
    user_lookup = TravelerLookup(model.users)
    answers_table = OutputTable(
        requests.sparkSession, files.join(out_dir, "answers"), _ANSWERS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = scratch.stage(batch_df)
        user_history = joins.lookup_join(
            history_lookup.around(staged_df),
            staged_df.select("user_id").distinct(),
            "user_id",
        )
        queries = joins.lookup_join(
            staged_df, user_lookup.around(staged_df), "user_id"
        ).select(*staged_df.columns, "features")
        exclusions = Exclusions(user_history, as_of="requested_at")
        recs = search.top(queries, recommend.requested_num_recs(), exclusions)
        recs = recs.select("request_id", "rank", "user_id", "dest_id", "score")
        answers_table.append(recommend.with_names(recs, destinations), batch_id)

    request_stream = requests.select(
        "request_id", "user_id", "num_recs", "requested_at"
    )
    return StreamJob(
        request_stream.dropDuplicates(["request_id"]),
        process_batch,
        answers_table,
        out_dir,
    )


def refresh_recommendations(
    ratings: DataFrame,
    dest_factors: DataFrame,
    settings: ALSSettings,
    landed: DataFrame,
    out_dir: str,
    n: int = recommend.DEFAULT_NUM_RECS,
) -> StreamJob:
    """Refit the factors of each user in a batch and upsert their recommendations into ``lists``.

    ``dest_factors`` is held fixed. Per-user state consists of the constant-size normal equations
    and the set of rated destinations, so a batch never rereads historical ratings. That set takes
    at most eight bytes per destination vector. ``landed`` is the same input read as a static
    DataFrame and is only used to detect hot keys.
    """
    search = VectorSearch(dest_factors, settings.rank)
    enriched_ratings = _with_vectors(ratings.filter(is_valid()), dest_factors, landed)
    state_aggs = [
        F.count("*").alias("rows"),
        *least_squares.normal_equations(settings.rank),
        F.collect_set("dest_id").alias("rated"),
    ]
    recs_table = OutputTable(
        ratings.sparkSession,
        files.join(out_dir, "lists"),
        _LISTS_SCHEMA,
        _get_latest_recommendations,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_vector = least_squares.ridge_solution(settings.reg_param)
        updated_users = scratch.stage(
            batch_df.withColumn("features", user_vector).drop("gram", "moment")
        )
        rated_pairs = updated_users.select(
            "user_id", F.explode("rated").alias("dest_id")
        )
        exclusions = Exclusions(rated_pairs, listed_in="rated")
        queries = updated_users["user_id", "features", "rated"]
        recs = search.top_lists(queries, n, exclusions, rounded_ties=True)
        recs_table.append(
            recs.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    return StreamJob(
        enriched_ratings.groupBy("user_id").agg(*state_aggs),
        process_batch,
        recs_table,
        out_dir,
        "update",
    )


def _with_vectors(
    valid_df: DataFrame, dest_factors: DataFrame, landed: DataFrame
) -> DataFrame:
    """Join ratings to their destination's ``features`` and repartition by user.

    A user's normal equations are dozens of times larger than a rating, and each input task would
    shuffle its own partial aggregates. Shuffling ratings is cheaper, especially before the join.
    """
    if sizing.is_small(dest_factors):
        return joins.lookup_join(
            _partition_by_traveler(valid_df, landed),
            dest_factors,
            "dest_id",
            like=landed,
        )
    return _partition_by_traveler(
        joins.lookup_join(valid_df, dest_factors, "dest_id", like=landed), landed
    )


def _partition_by_traveler(df: DataFrame, landed: DataFrame) -> DataFrame:
    """Repartition to match the state store. Salting hot keys adds a shuffle of the partial sums."""
    min_rows = int(_MIN_HOT_KEY_FRACTION * limits.TASK_ROWS.of(df.sparkSession))
    hot_keys = joins.find_hot_keys(
        landed.filter(F.isnotnull("user_id")), "user_id", min_rows=min_rows
    )
    if not hot_keys:
        return df.repartition("user_id")
    salt = F.pmod(F.spark_partition_id(), joins.salt_bucket_count("user_id", hot_keys))
    return df.withColumn("_salt", salt).repartition("user_id", "_salt").drop("_salt")


def _get_latest_recommendations(lists: DataFrame) -> DataFrame:
    return lists.groupBy("user_id").agg(
        F.max_by("matches", "batch").alias("matches"), F.max("batch").alias("batch")
    )

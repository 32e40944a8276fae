"""Streaming jobs that ingest raw records into validated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roamrank.functions.ratings import is_valid
from roamrank.operators import uploads
from roamrank.sources import files, scratch
from roamrank.sources.outputs import OutputTable
from roamrank.streaming.job import StreamJob, sum_by_key


def ingest_rating_files(lines: DataFrame, out_dir: str) -> StreamJob:
    """Route uploaded lines to ``ratings`` or ``quarantine``, with per-file counts in ``tally``."""
    spark = lines.sparkSession
    ratings_table = OutputTable(spark, files.join(out_dir, "ratings"))
    quarantine_table = OutputTable(spark, files.join(out_dir, "quarantine"))
    counts_schema = uploads.tally(uploads.parse(lines)).schema
    counts_table = OutputTable(
        spark, files.join(out_dir, "tally"), counts_schema, sum_by_key(["file_name"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = scratch.stage(uploads.parse(batch_df))
        ratings_table.append(uploads.select_accepted(parsed_df), batch_id)
        quarantine_table.append(uploads.select_rejected(parsed_df), batch_id)
        counts_table.append(uploads.tally(parsed_df), batch_id)

    return StreamJob(lines, process_batch, counts_table, out_dir)


def current_ratings(ratings: DataFrame, out_dir: str) -> StreamJob:
    """Upsert the latest valid rating per (user, destination) pair into ``current_ratings``.

    The table itself holds the state, and the row with the latest ``rated_at`` is kept regardless
    of arrival order. No watermark is needed, so rows are never dropped for being late.
    """
    valid_df = ratings.filter(is_valid())
    table = OutputTable(
        ratings.sparkSession,
        files.join(out_dir, "current_ratings"),
        uploads.current_ratings(valid_df).schema,
        merge=uploads.current_ratings,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(uploads.current_ratings(batch_df), batch_id)

    return StreamJob(valid_df.drop("received_at"), process_batch, table, out_dir)

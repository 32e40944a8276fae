"""Tests that streaming output is independent of micro-batch boundaries and failure points."""

import re
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.jobs import find_jobs
from roamrank.operators import uploads
from roamrank.plans import streams
from roamrank.sources import files
from roamrank.sources.outputs import output_table
from roamrank.sources.tables import Tables
from roamrank.streaming import ingest
from roamrank.streaming.lookup import TravelerLookup
from tests import made_up
from tests.comparison import assert_same_rows, physical_plan, rows_of, run_sql

JOBS = find_jobs()

# Maps each streaming job to its source table and the number of tables written per micro-batch.
STREAMS = {
    "stream_rating_files": ("rating_lines", 3),
    "stream_current_ratings": ("ratings", 1),
    "stream_destination_leaderboard": ("ratings", 1),
    "stream_daily_ratings": ("ratings", 3),
    "stream_model_error": ("ratings", 2),
    "stream_plan_requests": ("plan_requests", 1),
    "stream_refresh_recommendations": ("ratings", 1),
}
FAILURE_POINTS = [
    (name, commit_number)
    for name, (_, num_writes) in STREAMS.items()
    for commit_number in range(1, num_writes + 1)
]


def fail_after_commit(monkeypatch, commit_number):
    """Fail after the given commit succeeds but before the streaming checkpoint records it."""
    touch, calls = files.touch, []

    def failing_touch(*args):
        touch(*args)
        calls.append(1)
        if len(calls) == commit_number:
            raise InterruptedError

    monkeypatch.setattr(files, "touch", failing_touch)


@pytest.mark.parametrize(("name", "stop_at"), FAILURE_POINTS)
def test_restart_processes_backdated_files_exactly_once(
    spark, name, stop_at, odd_tables, tmp_path, configure, monkeypatch
):
    job, source = JOBS[name], STREAMS[name][0]
    source_rows = odd_tables[source]
    out_dir = str(tmp_path / "out")
    data_dir = made_up.write_tables(
        tmp_path / "data", **{**odd_tables, source: source_rows[0::3]}
    )
    job.run(spark, data_dir, out_dir)
    for part in (1, 2):
        made_up.add_file(
            tmp_path / "data", source, source_rows[part::3], days_old=30 * part
        )
    expected = rows_of(
        run_sql(job.sql, data_dir) if job.sql else job.run(spark, data_dir)
    )

    configure({limits.BATCH_FILES.key: "1", limits.BUCKET_BYTES.key: "1000"})
    fail_after_commit(monkeypatch, stop_at)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.run(spark, data_dir, out_dir)

    assert_same_rows(job.run(spark, data_dir, out_dir), expected)
    check_side_outputs(spark, name, data_dir, out_dir, source_rows)


def check_side_outputs(spark, job_name, data_dir, out_dir, source_rows):
    if job_name == "stream_rating_files":
        parsed_df = uploads.parse(Tables(spark, data_dir)["rating_lines"])
        expected = {
            "ratings": uploads.select_accepted(parsed_df),
            "quarantine": uploads.select_rejected(parsed_df),
        }
    elif job_name == "stream_daily_ratings":
        timestamped_rows = [
            row for row in source_rows if made_up.valid_rows([row]) and row[3]
        ]
        expected = {
            "late": [
                row for row in timestamped_rows if row[4] - row[3] > timedelta(days=7)
            ]
        }
    else:
        expected = {}
    for table, rows in expected.items():
        assert rows_of(rows)
        assert_same_rows(output_table(spark, out_dir, table).read(), rows)


def test_rerun_without_new_files_returns_stored_result(spark, odd_dir, tmp_path):
    first_run_rows = rows_of(
        streams.stream_destination_leaderboard(spark, odd_dir, str(tmp_path))
    )
    assert (
        rows_of(streams.stream_destination_leaderboard(spark, odd_dir, str(tmp_path)))
        == first_run_rows
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "ratings.parquet").mkdir()
    result = streams.stream_current_ratings(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["user_id", "dest_id", "rating", "rated_at"],
        0,
    )


def test_recommendations_are_cleared_when_user_rates_all_destinations(spark, tmp_path):
    def make_rating(user_id, dest_id):
        return user_id, dest_id, 4.0, made_up.START, made_up.START

    dest_factors = [(1, [1.0] * 8), (2, [0.5] * 8)]
    ratings = [make_rating(10, 1), make_rating(11, 1)]
    out_dir = str(tmp_path / "out")
    data_dir = made_up.write_tables(
        tmp_path / "data", dest_factors=dest_factors, ratings=ratings
    )
    assert streams.stream_refresh_recommendations(spark, data_dir, out_dir).count() == 2

    made_up.add_file(tmp_path / "data", "ratings", [make_rating(10, 2)])
    result = streams.stream_refresh_recommendations(spark, data_dir, out_dir)
    assert rows_of(result.drop("score")) == [(11, 1, 2)]


def test_refresh_resumes_after_catalog_exceeds_broadcast_limit(
    spark, odd_dir, odd_tables, tmp_path, configure
):
    expected = rows_of(streams.stream_refresh_recommendations(spark, odd_dir))
    initial_tables = {**odd_tables, "ratings": odd_tables["ratings"][0::2]}
    dirs = made_up.write_tables(tmp_path / "data", **initial_tables), str(
        tmp_path / "out"
    )
    streams.stream_refresh_recommendations(spark, *dirs)

    made_up.add_file(tmp_path / "data", "ratings", odd_tables["ratings"][1::2])
    configure({limits.BROADCAST_ROWS.key: "7"})
    assert_same_rows(streams.stream_refresh_recommendations(spark, *dirs), expected)


def test_daily_ratings_batch_prunes_unrelated_week_partitions(spark, tmp_path):
    def make_rating(day):
        return 1, 2, 4.0, *[made_up.START + timedelta(days=day)] * 2

    data_dir = made_up.write_tables(
        tmp_path / "data", ratings=[make_rating(0), make_rating(50), make_rating(100)]
    )
    streams.stream_daily_ratings(spark, data_dir, str(tmp_path / "out"))
    *older_week_files, _ = sorted(
        (tmp_path / "out" / "counted").glob("*/week=*/*.parquet")
    )
    for file in older_week_files:
        file.write_text("Damaged on purpose, so that reading it fails.")

    made_up.add_file(tmp_path / "data", "ratings", [make_rating(100), make_rating(101)])
    result = streams.stream_daily_ratings(spark, data_dir, str(tmp_path / "out"))

    assert (
        len(older_week_files) == 2
        and [row.num_ratings for row in result.collect()] == [1] * 4
    )


def test_traveler_lookup_prunes_buckets_after_first_batch(spark, small_dir, configure):
    configure({limits.BUCKET_BYTES.key: "2000"})
    ratings = Tables(spark, small_dir)["ratings"].select("user_id", "dest_id")
    lookup = TravelerLookup(ratings)
    batch_df = ratings.select(F.max("user_id").alias("user_id"))

    first_df = lookup.around(batch_df)
    second_df = lookup.around(batch_df)

    assert first_df is ratings and second_df.count() < ratings.count() / 4
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", physical_plan(second_df))
    assert_same_rows(
        second_df.join(batch_df, "user_id"), ratings.join(batch_df, "user_id")
    )


def test_running_stream_processes_new_files(spark, odd_tables, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path / "data", ratings=odd_tables["ratings"][:50]
    )
    job = ingest.current_ratings(
        Tables(spark, data_dir).stream("ratings"), str(tmp_path / "out")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        made_up.add_file(tmp_path / "data", "ratings", odd_tables["ratings"][50:])
        deadline = time.monotonic() + 60
        while job.result.last_number() < 1 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result.read(), run_sql(streams.STREAM_CURRENT_RATINGS_SQL, data_dir)
    )

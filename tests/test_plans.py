"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from roamrank import limits
from roamrank.operators import splits, travelers
from roamrank.plans import exploration, ingestion, relations, scoring
from roamrank.sources.tables import Tables
from tests.comparison import physical_plan


def get_scanned_columns(plan):
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_most_rated_destinations_uses_column_pruning_and_top_k(spark, small_dir):
    plan = physical_plan(exploration.most_rated_destinations(spark, small_dir))
    assert "dest_id:bigint" in get_scanned_columns(plan)
    assert "partial_sum(1)" in plan and "TakeOrderedAndProject" in plan


def test_valid_rating_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = physical_plan(exploration.traveler_rating_profiles(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(rating,1.0\)", plan)
    assert not any("received_at" in columns for columns in get_scanned_columns(plan))


@pytest.mark.parametrize(
    "job",
    [exploration.named_ratings, scoring.score_ratings, scoring.recommend_all_nested],
)
def test_small_lookups_avoid_shuffle(spark, small_dir, job):
    assert count_shuffles(physical_plan(job(spark, small_dir))) == 0


def test_large_lookups_are_not_broadcast(spark, small_dir, as_if_large):
    plan = physical_plan(scoring.score_ratings(spark, small_dir))
    assert "Broadcast" not in plan and "_salt" in plan


def test_unskewed_histories_use_one_shuffle(spark, small_dir, written_plans):
    tables = Tables(spark, small_dir)
    plan = physical_plan(travelers.histories(tables["ratings"], tables["destinations"]))
    assert count_shuffles(plan) == 1 and not written_plans


def test_hash_split_hashes_each_row_once(spark, small_dir, written_plans):
    split_dfs = splits.by_hash(Tables(spark, small_dir).valid_ratings())
    assert "".join([*written_plans, *map(physical_plan, split_dfs)]).count("md5(") == 1


def test_overlaps_use_partial_aggregation_and_shuffle_by_destination_pair(
    spark, small_dir, configure, written_plans
):
    configure({limits.TASK_ROWS.key: "2000"})
    relations.co_rated_destinations(spark, small_dir)
    assert "partial_sum(shared" in written_plans[-1]
    assert re.search(r"hashpartitioning\(dest_a#\w+, dest_b", written_plans[-1])
    assert not re.search(r"hashpartitioning\(dest_a#\w+, \d", written_plans[-1])


def test_schema_inference_does_not_write_data(spark, small_dir, written_plans):
    assert (
        ingestion.infer_ratings_csv_schema(spark, small_dir).count() == 3
        and not written_plans
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    plan = physical_plan(scoring.destination_audiences(spark, small_dir))
    assert re.search(r"row_number\(\), 100, Partial", plan)

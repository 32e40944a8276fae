"""Check that per-process memory usage stays bounded as input tables grow."""

import re

import pyarrow.compute as pc
import pytest

from roamrank import limits
from roamrank.model import ALSSettings
from roamrank.operators import co_rating, narrow_alternation, training
from roamrank.plans import batch_run, modeling, relations, scoring, tastes, upkeep
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows


def test_open_accounts_are_never_broadcast(spark, odd_dir, written_plans):
    upkeep.erase_closed_accounts(spark, odd_dir)
    account_plans = [plan for plan in written_plans if "travelers.parquet" in plan]
    assert len(account_plans) == 4 and not any(
        "Broadcast" in plan for plan in account_plans
    )


def test_closed_accounts_above_threshold_are_not_broadcast(
    spark, tmp_path, configure, written_plans
):
    configure({limits.BROADCAST_ROWS.key: "7"})
    ratings = [
        (user_id, 1, 4.0, None, made_up.START)
        for user_id in [*range(500), *[None, 9] * 300]
    ]
    data_dir = made_up.write_tables(
        tmp_path, ratings=ratings, travelers=[(3, None, None)]
    )
    counts_df = upkeep.erase_closed_accounts(spark, data_dir)
    assert_matches_sql(counts_df, upkeep.ERASE_CLOSED_ACCOUNTS_SQL, data_dir)
    (deletion_plan,) = [plan for plan in written_plans if "received_at" in plan]
    assert "Broadcast" not in deletion_plan


@pytest.fixture
def refuse_chunks(monkeypatch):
    """Return a helper that patches a function to fail if a chunk has too many list elements."""

    def enforce_chunk_limit(module, func_name, column, max_elements):
        original = getattr(module, func_name)

        def wrapper(chunk, *args):
            num_elements = len(pc.list_flatten(chunk[column]))
            if num_elements > max_elements:
                raise ValueError(f"A chunk has {num_elements} cells")
            return original(chunk, *args)

        monkeypatch.setattr(module, func_name, wrapper)

    return enforce_chunk_limit


@pytest.fixture
def many_ratings(spark):
    """Return ratings for 120,000 users who each rate the same ten destinations."""
    return spark.range(1_200_000).selectExpr(
        "id DIV 10 user_id", "id % 10 dest_id", "4d rating"
    )


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write a dataset of 80 users with ten ratings each and return its directory."""
    ratings = [
        (
            user_id,
            (user_id + offset) % 16,
            1.0 + user_id * offset % 5,
            made_up.START,
            made_up.START,
        )
        for user_id in range(80)
        for offset in range(10)
    ]
    data_dir = tmp_path_factory.mktemp("even")
    destinations = [(dest_id, None) for dest_id in range(16)]
    return made_up.write_tables(data_dir, ratings=ratings, destinations=destinations)


def test_training_processes_large_partition_in_chunks(many_ratings, refuse_chunks):
    refuse_chunks(narrow_alternation, "_fit_chunk", "dest_id", 250_000)
    model = training.train(many_ratings, ALSSettings(rank=2, max_iter=1))
    assert (model.users.count(), model.destinations.count()) == (120_000, 10)


@pytest.mark.parametrize(
    "job",
    [
        batch_run.recommend_end_to_end,
        modeling.compare_split_methods,
        modeling.cross_validate_model,
        modeling.evaluate_default_model,
        modeling.train_factor_model,
        upkeep.retrain_and_promote,
        modeling.tune_with_validation,
        modeling.implicit_recommendations,
    ],
)
def test_training_chunks_exceed_limit_by_less_than_one_user_history(
    spark, even_dir, configure, refuse_chunks, job
):
    configure({limits.TASK_ROWS.key: "100"})
    refuse_chunks(narrow_alternation, "_fit_chunk", "dest_id", 109)
    assert not job(spark, even_dir).isEmpty()


def test_category_prediction_scales_partitions_with_rating_count(
    spark, small_dir, configure, written_plans
):
    configure({limits.TASK_ROWS.key: "2000"})
    tastes.predict_primary_category(spark, small_dir)
    (examples_plan,) = [plan for plan in written_plans if "travelers.parquet" in plan]
    partition_counts = re.findall(
        r"hashpartitioning\(user_id[^)]*, (\d+)\)", examples_plan
    )
    assert min(map(int, partition_counts)) >= 10 and "SortMergeJoin" in examples_plan


def test_multi_round_offer_allocation_avoids_sort_by_rank(
    spark, tmp_path, written_plans
):
    data_dir = made_up.write_tables(
        tmp_path,
        destinations=[(dest_id, None) for dest_id in range(3)],
        user_factors=[(user_id, [1.0] * 8) for user_id in range(4)],
        dest_factors=[(dest_id, [3.0 - dest_id] * 8) for dest_id in range(3)],
    )
    offers_df = scoring.allocate_limited_offers(spark, data_dir)
    assert_same_rows(offers_df, [(0, 0, 24.0, 1), (1, 1, 16.0, 2), (2, 2, 8.0, 3)])
    assert not re.search(r"rank#\d+ ASC", "".join(written_plans))


def test_compute_overlaps_processes_large_partition_in_chunks(
    many_ratings, refuse_chunks
):
    refuse_chunks(co_rating, "_product_rows", "right", 250_000)
    overlaps_df = co_rating.compute_overlaps(many_ratings)
    assert_same_rows(
        overlaps_df["num_both", "lift", "cosine"], [(120_000, 1.0, 1.0)] * 45
    )


def test_similarities_aggregate_across_chunks(
    spark, even_dir, configure, refuse_chunks
):
    configure({limits.TASK_ROWS.key: "50"})
    refuse_chunks(co_rating, "_product_rows", "right", 59)
    similarity_df = relations.destination_rating_similarity(spark, even_dir)
    assert_matches_sql(
        similarity_df, relations.DESTINATION_RATING_SIMILARITY_SQL, even_dir
    )

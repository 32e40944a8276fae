"""Check that neighbor search and scoring share one rating matrix. Edge-case data is synthetic."""

import math
import re

import pytest

from roamrank.operators import co_rating, neighborhood
from roamrank.plans import relations
from roamrank.sources.tables import Tables
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows, physical_plan


def write_ratings(data_dir, extra_rows):
    """Write ratings where five users rate destinations 1-3 and user 9 only 1, plus `extra_rows`."""
    rows = [
        (user_id, dest_id, 4.0) for user_id in range(5) for dest_id in (1, 2, 3)
    ] + [(9, 1, 2.0), *extra_rows]
    return made_up.write_tables(
        data_dir, ratings=[(*row, None, made_up.START) for row in rows]
    )


def test_scoring_reuses_rating_matrix_from_overlap_computation(
    spark, small_dir, written_plans
):
    result = relations.neighbor_recommendations(spark, small_dir)
    neighbors_plan, histories_plan = written_plans[-2:]
    assert len(re.findall(r"^\(\d+\) MapInArrow", neighbors_plan, re.MULTILINE)) == 1
    assert "InMemoryTableScan" in histories_plan
    assert not re.search(
        r"hashpartitioning\(user_id#\w+, \d+\), ENSURE_REQUIREMENTS", histories_plan
    )
    assert "ratings.parquet" not in physical_plan(result)
    assert_matches_sql(result, relations.NEIGHBOR_RECOMMENDATIONS_SQL, small_dir)


@pytest.mark.parametrize("rating", [None, math.nan, 7.0])
def test_single_invalid_rating_in_file_marks_destination_as_seen(
    spark, tmp_path, rating
):
    result = relations.neighbor_recommendations(
        spark, write_ratings(tmp_path, [(9, 2, rating)])
    )
    assert_same_rows(result, [(9, 1, 3, 2.0 * 5 / 6)])


def test_handles_null_ids_and_duplicate_pairs_with_and_without_matrix(spark, tmp_path):
    extra_rows = [
        (9, 1, 5.0),
        (9, 1, 5.0),
        (9, 1, 0.0),
        (None, 2, 3.0),
        (9, None, 3.0),
        (8, 1, None),
    ]
    tables = Tables(spark, write_ratings(tmp_path, extra_rows))
    expected = [(9, 1, 2, 4.0 * 5 / 6), (9, 2, 3, 4.0 * 5 / 6)]
    assert_same_rows(relations.neighbor_recommendations(spark, tables.folder), expected)
    neighbors = co_rating.find_jaccard_neighbors(
        co_rating.compute_overlaps(tables.valid_ratings())
    )
    assert_same_rows(neighborhood.recommend(tables["ratings"], neighbors), expected)

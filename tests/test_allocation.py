"""Tests that allocation avoids redundant work and handles edge cases. All data is synthetic."""

from roamrank import limits
from roamrank.operators import allocation, ranking
from roamrank.plans import scoring
from roamrank.sources.tables import Tables
from tests import made_up
from tests.comparison import assert_same_rows


def write_campaign(data_dir, user_ids, seen_pairs=()):
    """Write input tables in which every user ranks the destinations in the order 0, 1, 2."""
    return made_up.write_tables(
        data_dir,
        ratings=[
            (user_id, dest_id, None, None, made_up.START)
            for user_id, dest_id in seen_pairs
        ],
        destinations=[(dest_id, None) for dest_id in range(3)],
        user_factors=[(user_id, [1.0] * 8) for user_id in user_ids],
        dest_factors=[(dest_id, [3.0 - dest_id] * 8) for dest_id in range(3)],
    )


def test_later_rounds_do_not_rescan_inputs(spark, tmp_path, written_plans):
    offers = scoring.allocate_limited_offers(
        spark, write_campaign(tmp_path, range(4), [(1, 1)])
    )
    assert_same_rows(offers, [(0, 0, 24.0, 1), (2, 1, 16.0, 2), (1, 2, 8.0, 2)])
    for table in ("ratings.parquet", "user_factors.parquet"):
        assert sum(table in plan for plan in written_plans) == 1


def test_ranks_offers_only_for_destinations_over_capacity(spark, tmp_path, monkeypatch):
    original_numbered = ranking.numbered
    ranked_dest_ids = []

    def numbered_spy(df, *args):
        ranked_dest_ids.append([row.dest_id for row in df.collect()])
        return original_numbered(df, *args)

    monkeypatch.setattr(ranking, "numbered", numbered_spy)
    scoring.allocate_limited_offers(spark, write_campaign(tmp_path, range(4)))
    assert ranked_dest_ids == [[0, 0, 0, 0], [1, 1, 1], [2, 2]]


def test_handles_null_unknown_and_duplicate_ids(spark, tmp_path):
    seen_pairs = [
        (None, 0),
        (2, None),
        (2, 99),
        (99, 0),
        (2, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (3, 2),
    ]
    tables = Tables(spark, write_campaign(tmp_path, [0, 1, 1, 2, 3], seen_pairs))
    offers = allocation.allocate(tables.stored_model(), tables["ratings"], room=2)
    assert_same_rows(
        offers, [(0, 1, 0, 24.0), (1, 1, 0, 24.0), (1, 2, 1, 16.0), (2, 2, 2, 8.0)]
    )


def test_excludes_seen_destinations_when_broadcast_limit_is_exceeded(
    spark, tmp_path, configure
):
    configure({limits.BROADCAST_ROWS.key: "1"})
    data_dir = write_campaign(tmp_path, range(3), [(0, 0), (0, 1), (2, 2)])
    offers = scoring.allocate_limited_offers(spark, data_dir)
    assert_same_rows(offers, [(0, 2, 8.0, 1), (1, 0, 24.0, 1), (2, 1, 16.0, 2)])

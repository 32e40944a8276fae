"""Tests for complete account erasure and atomic publishing of model releases."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from roamrank.plans import upkeep
from roamrank.sources import files, model_store
from tests import brute_force, made_up
from tests.comparison import assert_same_rows, rows_of, sides_of


def test_rerun_purges_erased_rows_from_all_files(spark, odd_dir, odd_tables, tmp_path):
    out_dir = tmp_path / "out"
    active_travelers = odd_tables["travelers"][::2]
    upkeep.erase_closed_accounts(spark, odd_dir, str(out_dir))
    updated_dir = made_up.write_tables(
        tmp_path / "later", **{**odd_tables, "travelers": active_travelers}
    )
    counts = rows_of(upkeep.erase_closed_accounts(spark, updated_dir, str(out_dir)))

    allowed_ids = {None, *(row[0] for row in active_travelers)}
    for name, user_id_index in (
        ("ratings", 0),
        ("plan_requests", 1),
        ("user_factors", 0),
    ):
        stored_tables = [
            pq.read_table(file)
            for file in (out_dir / f"{name}.parquet").rglob("*.parquet")
        ]
        actual_ids = [
            (user_id,)
            for table in stored_tables
            for user_id in table["user_id"].to_pylist()
        ]
        expected_ids = [
            (row[user_id_index],)
            for row in odd_tables[name]
            if row[user_id_index] in allowed_ids
        ]
        assert len(stored_tables) == 2 and rows_of(actual_ids) == rows_of(expected_ids)

    made_up.add_file(out_dir, "travelers", active_travelers)
    rerun_df = upkeep.erase_closed_accounts(spark, str(out_dir))
    assert rows_of(rerun_df) == [(*row[:2], 0, 0) for row in counts]


def test_erasure_rejects_input_dir_as_output_dir(spark, odd_dir):
    with pytest.raises(ValueError, match="folder of their own"):
        upkeep.erase_closed_accounts(spark, odd_dir, f"{odd_dir}/")


@pytest.mark.parametrize(
    ("stored_value", "released"), [(0.25, "candidate"), (0.5, "stored")]
)
def test_better_model_is_released_with_its_recommendations(
    spark, tmp_path, monkeypatch, stored_value, released
):
    pairs = [
        (user_id, dest_id)
        for user_id in range(12)
        for dest_id in range(15)
        if (user_id + dest_id) % 3 == 0
    ]
    pairs += [(user_id, 20) for user_id in range(12)]
    new_ratings = [(0, 1, 4.0), (0, 1, 4.0), (5, 3, 4.0)]
    lines = [*(",".join(map(str, row)) for row in new_ratings), "99,1,4.0", "1,3,9.0"]
    data_dir = made_up.write_tables(
        tmp_path / "data",
        ratings=[(*pair, 4.0, made_up.START, made_up.START) for pair in pairs],
        rating_lines=[("a.csv", *line) for line in enumerate(lines)],
        user_factors=[(user_id, [1.0] * 8) for user_id in (0, 1, 5, 99)],
        dest_factors=[(dest_id, [stored_value] * 8) for dest_id in range(15)],
    )
    out_dir = str(tmp_path)
    release_dir = str(tmp_path / "release")

    row = upkeep.retrain_and_promote(spark, data_dir, out_dir).first()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", Mock(side_effect=InterruptedError))
        upkeep.retrain_and_promote(
            spark, made_up.write_tables(tmp_path / "nothing"), out_dir
        )

    assert row[:3] == (len(pairs), 3, 4 - 8 * stored_value) and row.released == released
    factors = sides_of(model_store.load_model(spark, release_dir)[0])
    assert brute_force.rmse(new_ratings, *factors) == pytest.approx(min(row[2:4]))
    expected = brute_force.top_lists(*factors, seen={*pairs, (0, 1), (5, 3), (99, 1)})
    recommendations = rows_of(
        model_store.load_attached(spark, release_dir, "recommendations")
    )
    assert not {(user_id, dest_id) for user_id, _, dest_id, _ in recommendations} & {
        *pairs,
        (0, 1),
        (5, 3),
        (99, 1),
    }
    assert_same_rows(
        *[
            [(*entry[:2], entry[3]) for entry in rows]
            for rows in (recommendations, expected)
        ]
    )

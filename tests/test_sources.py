"""Tests for CSV I/O, job outputs, model persistence and scratch storage."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from roamrank.model import ALSSettings
from roamrank.plans import ingestion, scoring, splitting
from roamrank.sources import csv_files, files, model_store, scratch
from roamrank.sources.outputs import Output, OutputTable, output_table
from roamrank.sources.tables import Tables
from roamrank.streaming.job import sum_by_key
from tests import made_up
from tests.comparison import assert_same_rows, rows_of


def numbers(spark, *values):
    return spark.createDataFrame(
        [("key", value) for value in values], "key string, value bigint"
    )


def fail_before_commit(monkeypatch, after=0):
    """Allow `after` commits, then fail the next write between writing its data and committing."""
    touch, calls = files.touch, []

    def failing_touch(*args):
        calls.append(1)
        if len(calls) == after + 1:
            raise InterruptedError
        touch(*args)

    monkeypatch.setattr(files, "touch", failing_touch)


def test_catalog_csv_round_trip_preserves_special_characters(
    spark, tmp_path, as_if_large
):
    # Generate random names from tokens that commonly break CSV parsing.
    tokens = [*',"\\\n\r\t #\0;é⛵', '""', "\r\n", "null", "NaN", "destId,name"]
    tokens += [
        "e\N{COMBINING TILDE}",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
        "x" * 5_000,
    ]
    rng = random.Random(0)
    names = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3_000)),
    ]
    rows = rng.sample(list(enumerate(names, start=-50)), len(names))
    catalog = spark.createDataFrame(rows, "dest_id bigint, name string")

    catalog_dir = csv_files.write_catalog(catalog, str(tmp_path))

    assert_same_rows(
        csv_files.read_catalog(spark, catalog_dir),
        [(k, name or None) for k, name in rows],
    )
    part_files = sorted(Path(catalog_dir).glob("*.csv"))
    written_rows = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as handle:
            header, *body = csv.reader(handle)
        assert header == ["destId", "name"]
        written_rows += body
    assert len(part_files) > 1
    assert written_rows == [[str(key), name or ""] for key, name in sorted(rows)]


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    catalog_path = tmp_path / "catalog.csv"
    ratings_path = tmp_path / "ratings.csv"
    catalog_path.write_bytes(
        'destId,name\r\n1,"Ålby, ""North"""\r\n2,Vik\r\n'.encode("utf-8-sig")
    )
    ratings_path.write_bytes(
        "userId,destId,rating\r\n1,2,4.5\r\n3,4,N/A\r\n".encode("utf-8-sig")
    )
    names = rows_of(csv_files.read_catalog(spark, str(catalog_path)))
    assert names == [(1, 'Ålby, "North"'), (2, "Vik")]
    assert rows_of(csv_files.read_ratings(spark, str(ratings_path))) == [
        (1, 2, 4.5),
        (3, 4, None),
    ]


def test_read_ratings_supports_schema_inference(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,destId,rating\n4300000000001,2,4.5\n")
    inferred_df = csv_files.read_ratings(spark, str(tmp_path), infer_types=True)
    assert inferred_df.dtypes == [
        ("user_id", "bigint"),
        ("dest_id", "int"),
        ("rating", "double"),
    ]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    contents = {
        "plain.csv": "userId,destId,rating,timestamp\n" + "1,2,4.5,99\n" * 40,
        "swapped [2] 100%.csv": '\n"destId", USERID ,rating\n3,4,1.5\n',
        "wide{a,b}.csv": 'note,rating,note,destId,userId\n"a,b",2.5,,5,6\n',
        "empty.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    expected = [(1, 2, 4.5)] * 40 + [(4, 3, 1.5), (6, 5, 2.5)]
    assert rows_of(csv_files.read_ratings(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "header", ["userId,rating", "1,2,3", "userId,destId,destId,rating"]
)
def test_rejects_file_with_missing_or_duplicate_columns(spark, tmp_path, header):
    (tmp_path / "good.csv").write_text("userId,destId,rating\n1,2,4.5\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match=r"bad\.csv needs one column"):
        csv_files.read_ratings(spark, str(tmp_path))


def create_partitioned_ratings(spark, num_files):
    return spark.range(0, 12, 1, num_files).selectExpr(
        "id user_id", "id dest_id", "4.5D rating"
    )


def test_export_writes_plain_csv_and_overwrites_on_rerun(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not ours")
    file_counts = []
    for num_files in (2, 5, 1, 3, 3):
        csv_files.write_ratings(
            create_partitioned_ratings(spark, num_files), str(tmp_path)
        )
        exported_df = spark.read.csv(str(tmp_path), header=True, inferSchema=True)
        assert rows_of(exported_df) == [(key, key, 4.5) for key in range(12)]
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert (
        len(set(file_counts[1:])) == 1
        and (tmp_path / "_notes.txt").read_text() == "not ours"
    )


def test_incomplete_export_is_rejected_until_rewritten(spark, tmp_path, monkeypatch):
    csv_files.write_ratings(create_partitioned_ratings(spark, 4), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "copy", Mock(side_effect=InterruptedError))
        csv_files.write_ratings(create_partitioned_ratings(spark, 1), str(tmp_path))
    with pytest.raises(OSError, match="incomplete"):
        csv_files.read_ratings(spark, str(tmp_path))
    csv_files.write_ratings(create_partitioned_ratings(spark, 1), str(tmp_path))
    assert csv_files.read_ratings(spark, str(tmp_path)).count() == 12


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ratings_csv_round_trip,
        ingestion.catalog_csv_round_trip,
        splitting.hash_split,
        scoring.named_recommendations,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = rows_of(job(spark, odd_dir, str(tmp_path)))
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_run_rows)


def test_split_partitions_are_independently_readable(spark, odd_dir, tmp_path):
    result = splitting.hash_split(spark, odd_dir, str(tmp_path))
    table_dir = tmp_path / "split_ratings"
    for split in ("train", "test"):
        expected = result.filter(F.col("split") == split).drop("split")
        assert_same_rows(spark.read.parquet(f"{table_dir}/split={split}"), expected)


def test_rerun_clears_stale_split_partitions(spark, odd_dir, empty_dir, tmp_path):
    splitting.hash_split(spark, odd_dir, str(tmp_path))
    assert splitting.hash_split(spark, empty_dir, str(tmp_path)).isEmpty()
    assert spark.read.parquet(str(tmp_path / "split_ratings")).isEmpty()


def test_load_overwrites_ratings_and_quarantine(spark, small_dir, odd_dir, tmp_path):
    ingestion.load_rating_files(spark, small_dir, str(tmp_path))
    validated_df = ingestion.load_rating_files(spark, odd_dir, str(tmp_path))
    validated_df = validated_df.join(
        Tables(spark, odd_dir)["rating_lines"], ["file_name", "line_no"]
    )

    loaded_df = spark.read.parquet(str(tmp_path / "uploaded_ratings"))
    assert_same_rows(
        loaded_df, validated_df.filter("status = 'ok'").select(*loaded_df.columns)
    )
    rejected_df = validated_df.filter("status NOT IN ('ok', 'blank', 'header')")
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df, rejected_df.select("file_name", "line_no", "line", "status")
    )


def test_merge_is_restartable_and_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    expected = rows_of(ingestion.merge_rating_uploads(spark, odd_dir))
    assert {row[3] for row in expected} == {"inserted", "updated", "unchanged"}

    fail_before_commit(monkeypatch, after=1)
    with pytest.raises(InterruptedError):
        ingestion.merge_rating_uploads(spark, odd_dir, str(tmp_path))
    committed_df = output_table(spark, str(tmp_path), "current_ratings").read()
    assert committed_df.count() == sum(row[3] != "inserted" for row in expected)

    assert_same_rows(
        ingestion.merge_rating_uploads(spark, odd_dir, str(tmp_path)), expected
    )
    rerun_df = ingestion.merge_rating_uploads(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, [(*row[:3], "unchanged") for row in expected])


def test_merge_reinitializes_when_source_ratings_change(spark, tmp_path):
    timestamps = made_up.START, made_up.START
    tables = {
        "ratings": [(1, 1, 2.0, *timestamps)],
        "rating_lines": [("a.csv", 1, "1,1,5")],
    }
    dirs = made_up.write_tables(tmp_path / "data", **tables), str(tmp_path / "out")
    ingestion.merge_rating_uploads(spark, *dirs)
    made_up.add_file(tmp_path / "data", "ratings", [(2, 2, 3.0, *timestamps)])
    merged = rows_of(ingestion.merge_rating_uploads(spark, *dirs))
    assert merged == [(1, 1, 5.0, "updated"), (2, 2, 3.0, "unchanged")]


def test_interrupted_write_preserves_previous_version(spark, tmp_path, monkeypatch):
    table = OutputTable(spark, str(tmp_path))
    table.replace(numbers(spark, 1))
    fail_before_commit(monkeypatch)
    with pytest.raises(InterruptedError):
        table.replace(numbers(spark, 2))
    assert rows_of(OutputTable(spark, str(tmp_path)).read()) == [("key", 1)]


def test_failed_write_cleans_up_partial_output(spark, tmp_path):
    failing_df = numbers(spark, 1).withColumn(
        "value", F.raise_error("stop").cast("bigint")
    )
    with pytest.raises(Exception, match="stop"):
        OutputTable(spark, str(tmp_path)).replace(failing_df)
    assert not list(tmp_path.iterdir())


def test_repeated_publishes_do_not_accumulate_files(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    file_counts = []
    for _ in range(20):
        output.publish(lambda path: None)
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert file_counts[-1] == file_counts[1]


def test_append_skips_replayed_batches_and_compacts_output(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), merge=sum_by_key(["key"]))
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 6, 7, 7, 3, 8]:
        table.append(numbers(spark, 10**batch_id), batch_id)
    assert rows_of(table.read()) == [("key", 111_111_111)]
    assert len(table.paths()) == len(list(tmp_path.glob("0*"))) == 2


def test_compaction_preserves_partitions(spark, tmp_path):
    table = OutputTable(
        spark, str(tmp_path), "key string, value bigint", partition_by="value"
    )
    for batch_id in range(9):
        table.append(numbers(spark, -1, batch_id), batch_id)
    assert (len(table.paths()), table.read().count()) == (2, 18)
    assert [table.read_partitions(values).count() for values in ([-1, 8], [1], [])] == [
        10,
        1,
        0,
    ]


def test_cleanup_only_removes_directories_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_run_path = Output(spark, str(tmp_path)).publish(lambda path: None)
    output = Output(spark, str(tmp_path))
    first, second, third = (output.publish(lambda path: None) for _ in range(3))
    path_exists = [
        Path(path).exists() for path in (previous_run_path, first, second, third)
    ]
    assert path_exists == [True, False, True, True]
    assert (tmp_path / "notes.txt").exists() and output.paths() == [third]
    assert output.superseded_paths() == [previous_run_path, second]


def test_reading_missing_table_or_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OutputTable(spark, str(tmp_path)).read()
    with pytest.raises(FileNotFoundError):
        model_store.load_model(spark, str(tmp_path))


def test_save_model_overwrites_previous_model(spark, small_dir, odd_dir, tmp_path):
    model = Tables(spark, odd_dir).stored_model()
    settings = ALSSettings(rank=8, reg_param=0.5, seed=1)
    model_store.save_model(
        Tables(spark, small_dir).stored_model(), ALSSettings(8), str(tmp_path)
    )
    model_store.save_model(model, settings, str(tmp_path))
    loaded_model, loaded_settings = model_store.load_model(spark, str(tmp_path))
    assert (loaded_model.rank, loaded_settings) == (8, settings)
    assert_same_rows(loaded_model.users, model.users)
    assert_same_rows(loaded_model.destinations, model.destinations)


def test_staged_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch.scope():
        (file,) = scratch.stage(spark.range(0, 5, 1, 1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.is_relative_to(scratch.shared_root(spark).removeprefix("file:"))
        assert path.exists()
    assert not path.parent.exists()


def test_staged_context_manager_deletes_only_its_own_table(spark):
    with scratch.staged(spark.range(0, 5, 1, 1)) as temp_df:
        (file,), retained_df = temp_df.inputFiles(), scratch.stage(temp_df)
    assert not Path(file.removeprefix("file://")).exists() and retained_df.count() == 5


def test_stage_chain_deletes_intermediate_tables(spark):
    intermediate_files = []

    def add_one(df):
        staged_df = scratch.stage(df)
        intermediate_files.extend(df.inputFiles() + staged_df.inputFiles())
        return staged_df.selectExpr("id + 1 AS id")

    assert rows_of(scratch.stage_chain(spark.range(0, 1, 1, 1), [add_one] * 3)) == [
        (3,)
    ]
    assert len(intermediate_files) == 5 and not any(
        Path(file.removeprefix("file://")).exists() for file in intermediate_files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_OPTION):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))

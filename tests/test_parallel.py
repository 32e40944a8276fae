"""Check that concurrent actions behave as if they ran on the calling thread."""

import threading
from pathlib import Path

import pytest

from roamrank import parallel
from roamrank.sources import scratch


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def wait_at_barrier(value):
        barrier.wait()
        return value

    assert parallel.map_concurrently(spark, wait_at_barrier, [3, 1, 2]) == [3, 1, 2]


def test_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        parallel.run(spark, lambda: 1, lambda: 1 / 0)


def test_staged_files_are_deleted_when_caller_scope_exits(spark):
    with scratch.scope():
        (staged_df,) = parallel.map_concurrently(
            spark, scratch.stage, [spark.range(0, 5, 1, 1)]
        )
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists()
    assert not staged_file.exists()

"""Tests that multi-step jobs return the same rows when all executor state is lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from roamrank.jobs import find_jobs
from tests.comparison import assert_same_rows, rows_of

JOBS = find_jobs()


def simulate_executor_loss(spark):
    """Simulate executor loss by removing all cached blocks and unregistering all shuffle outputs."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    [
        "bias_baseline_model",
        "dense_rating_core",
        "evaluate_default_model",
        "neighbor_recommendations",
        "rating_graph_components",
        "refresh_stored_model",
    ],
)
def test_job_recovers_from_executor_loss_before_every_write(
    spark, odd_dir, monkeypatch, name
):
    expected = rows_of(JOBS[name].run(spark, odd_dir))
    original_write = DataFrameWriter.parquet
    loss_events = []

    def write_after_loss(*args, **kwargs):
        loss_events.append(simulate_executor_loss(spark))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_loss)
    result = JOBS[name].run(spark, odd_dir)
    simulate_executor_loss(spark)

    assert loss_events and expected
    assert_same_rows(result, expected, tolerance=1e-5)

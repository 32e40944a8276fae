"""SparkSession setup for the CLI. Library callers provide their own session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_OPTION = "spark.sql.shuffle.partitions"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Outputs have few partitions, so concurrent writers let a task skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state grows with travelers and requests, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM won't JIT-compile larger methods, e.g. a high-rank dot product in whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative jobs run many short queries. These settings reduce the per-query overhead of
    # capturing Python call sites, generating plan descriptions and recompiling generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("roamrank").config(
        map={**DEFAULTS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    # In local mode, the default 200 shuffle partitions would give each stream 200 tiny state stores.
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_OPTION, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_OPTION, sc.defaultParallelism)
    return spark

"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from roamrank import limits
from roamrank.session import create_session
from tests import made_up
from tests.comparison import physical_plan

# These settings force even small inputs through the code paths meant for very large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    limits.BROADCAST_ROWS.key: "7",
    limits.TASK_ROWS.key: "150",
    limits.BUCKET_BYTES.key: "1000",
    limits.HISTORY_CHUNK_SIZE.key: "8",
    limits.BATCH_FILES.key: "1",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.ui.showConsoleProgress": "false",
            # As on a cluster, workers must not import the package from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture(params=["as_it_is", "as_if_large"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plans of all staged or written tables, which the final plan omits."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return plans


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data: Path) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data: Path) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[tuple]]:
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, odd_tables: dict[str, list[tuple]]
) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), parts=2, **odd_tables)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    return made_up.write_tables(
        data_dir, parts=2, ratings=made_up.make_clustered_ratings()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))

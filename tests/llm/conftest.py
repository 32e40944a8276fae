"""Corpus test fixtures. ``TOKENIZER_DIR`` points to the directory of vocabulary files."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return made_up.make_edge_case_rows()


@pytest.fixture
def odd_docs(spark: SparkSession, odd_rows: list[tuple]) -> DataFrame:
    return made_up.add_conflicting_columns(made_up.create_df(spark, odd_rows))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return made_up.create_df(spark, [])

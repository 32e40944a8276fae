"""Helpers for comparing results with reference SQL and with each other, ignoring row order."""

from __future__ import annotations

import io
import math
import re
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roamrank.model import FactorModel
from roamrank.sources.tables import Tables
from tests import brute_force

# Jobs write from multiple threads and stdout redirection is process-wide, so it needs a lock.
_PRINTING = threading.Lock()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                source = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(_normalize_value, result), key=_sort_key)


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ratings, selecting the three columns used for training."""
    return (
        Tables(spark, data_dir).valid_ratings().select("user_id", "dest_id", "rating")
    )


def sides_of(model: FactorModel) -> list[brute_force.Vectors]:
    """Collect the user and destination factor vectors, each keyed by id."""
    factor_dfs = (
        model.users["user_id", "features"],
        model.destinations["dest_id", "features"],
    )
    return [brute_force.as_vectors(rows_of(df)) for df in factor_dfs]


def assert_same_rows(actual: object, expected: object, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, comparing floats within ``tolerance``."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the query's output."""
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def documented_columns(description: str) -> list[str]:
    """Parse the output column names from a job's description."""
    return re.findall(
        r"\w+", re.search(r"Returns one row[^`]*``([^`]*)``", description).group(1)
    )


def physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with _PRINTING, redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (2, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (2, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

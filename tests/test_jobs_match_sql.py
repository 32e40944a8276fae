"""Check that every job with a reference SQL query returns the same rows as that query."""

import re

import pytest

from roamrank.jobs import find_jobs
from tests.comparison import assert_matches_sql, documented_columns, physical_plan

JOBS = find_jobs()
parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.sql]
)


@pytest.fixture
def check(spark, name, written_plans):
    def run_and_verify(data_dir):
        result = JOBS[name].run(spark, data_dir)
        for plan in [*written_plans, physical_plan(result)]:
            assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
        assert result.columns == documented_columns(JOBS[name].description)
        assert_matches_sql(result, JOBS[name].sql, data_dir)

    return run_and_verify


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(check, small_dir):
    check(small_dir)


@parametrize_sql_jobs
def test_matches_sql_on_edge_case_data(check, odd_dir, either_route):
    check(odd_dir)


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(check, empty_dir):
    check(empty_dir)

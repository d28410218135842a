"""Tests that every job with equivalent SQL matches DuckDB's result for that SQL and avoids cross joins."""

import re

import pytest

from keepline.catalog import JOBS, get_equivalent_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql

pytestmark = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_equivalent_sql(job)]
)


def assert_job_matches_sql(spark, name, data_dir):
    job = JOBS[name]
    expected = run_sql(get_equivalent_sql(job), data_dir)
    result_df = job(spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    assert_same_rows(result_df.toArrow(), expected)
    return len(expected)


def test_matches_sql_on_typical_tables(spark, name, medium_dir):
    assert assert_job_matches_sql(spark, name, medium_dir) > 0


def test_matches_sql_on_edge_case_and_skewed_tables(
    spark, name, awkward_dir, as_if_large, configure
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    assert assert_job_matches_sql(spark, name, awkward_dir) > 0


def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)

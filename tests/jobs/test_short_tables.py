"""Tests that every job handles empty input tables."""

import pytest

from millrace.jobs.catalog import discover_jobs, get_reference_queries
from tests.odd_tables import write_small_tables
from tests.support import assert_matches_sql

pytestmark = pytest.mark.thorough

JOBS = discover_jobs()
STATEMENTS = get_reference_queries()


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory) -> str:
    return write_small_tables(small_data, tmp_path_factory.mktemp("empty"), rows=0)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_data, name):
    result = JOBS[name](spark, empty_data)
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], empty_data)
    else:
        result.collect()

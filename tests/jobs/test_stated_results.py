"""Tests that each job with a reference SQL query matches it on typical and edge-case data."""

import pytest

from millrace.jobs.catalog import discover_jobs, get_reference_queries
from tests.support import assert_matches_sql

JOBS = discover_jobs()
STATEMENTS = get_reference_queries()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_query(spark, folder, request, name):
    if not folder.is_usual:
        request.getfixturevalue("as_if_large")
    assert_matches_sql(JOBS[name](spark, folder.path), STATEMENTS[name], folder.path)

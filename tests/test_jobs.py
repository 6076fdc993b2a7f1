"""Test every job against its equivalent SQL and on empty input."""

from __future__ import annotations

import pytest

from playlist_engine.equivalent_sql import get_equivalent_sql
from playlist_engine.jobs import JOBS
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name], JOBS[name](spark, sample_dir), sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_across_partitions(scattered, odd_dir, name):
    row_count = assert_matches_sql(JOBS[name], JOBS[name](scattered, odd_dir), odd_dir)
    assert row_count > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(JOBS[name], result, empty_dir)
    else:
        assert result.columns and not result.collect()

"""Test that every job with reference SQL matches its result exactly on typical, edge-case and empty feeds."""

import pytest

from tests.ahead import started_ahead
from tests.comparison import assert_matches_sql
from txnlake.catalog import all_jobs, expected_sql

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]


@pytest.fixture(scope="module")
def checks(request, spark, cramped_spark, data_dir, awkward_dir, empty_dir):
    scenarios = {
        "ordinary": (spark, data_dir),
        "awkward": (cramped_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_job(name: str, feeds: str) -> None:
        session, input_dir = scenarios[feeds]
        result_df = JOBS[name](session, input_dir)
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result_df, expected_sql(JOBS[name]), input_dir)
        else:
            result_df.toArrow()

    with started_ahead(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize(
    "name, feeds",
    [
        (name, feeds)
        for feeds in ("ordinary", "awkward", "empty")
        for name in JOBS_WITH_SQL
    ],
)
def test_job_matches_its_sql(checks, name, feeds):
    checks[name, feeds].result()


@pytest.mark.parametrize(
    "name, feeds", [(name, "empty") for name in JOBS if name not in JOBS_WITH_SQL]
)
def test_job_without_sql_handles_empty_feeds(checks, name, feeds):
    checks[name, feeds].result()

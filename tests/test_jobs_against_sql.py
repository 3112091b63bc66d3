"""Every job with a reference SQL query must return the same rows as that query does in DuckDB."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starwharf.catalog import discover_jobs
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql

JOBS = discover_jobs()
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}

# The edge-case dataset runs with large-table planner settings and a non-UTC session time zone.
SETTINGS_BY_DATASET = {
    "odd_dir": {
        **LARGE_TABLE_SETTINGS,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a comparison future per selected job on one dataset. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for setting, value in SETTINGS_BY_DATASET[request.param].items():
        session.conf.set(setting, value)

    def assert_job_matches_sql(name: str) -> None:
        assert_matches_sql(JOBS[name](session, data_dir), SQL_BY_JOB[name], data_dir)

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(assert_job_matches_sql, name)
            for name in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()

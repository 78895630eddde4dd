"""Compare jobs that can be expressed in SQL against DuckDB on edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewash.jobs.catalog import all_jobs
from tablewash.jobs.sql import build_job_queries
from tests.helpers import assert_rows_equal, run_sql

JOBS = all_jobs()
EXPECTED_RESULTS = build_job_queries()


def check(spark, data_dir: str, name: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, EXPECTED_RESULTS[name])
    actual = JOBS[name](spark, data_dir)
    assert expected_rows
    assert actual.columns == expected_columns
    assert_rows_equal(actual, expected_rows)


@pytest.fixture(scope="module")
def finished_checks(request, spark, odd_data):
    """Check the selected jobs concurrently, since single-threaded query planning dominates on small tables."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "finished_checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, odd_data, name) for name in job_names}


@pytest.mark.parametrize(
    "name",
    ["clean_survey", "summarize_clean_survey", "inspect_raw_survey", "stage_samples"],
)
def test_job_matches_reference_sql_on_sample_tables(spark, medium_data, name):
    check(spark, medium_data, name)

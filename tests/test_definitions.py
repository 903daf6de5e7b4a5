"""Check that every job with a SQL definition returns the same rows as that definition."""

import inspect

import pytest

from ledgermill.cli import JOBS
from ledgermill.definitions import sql_names
from tests.support import simulate_cluster, assert_same_rows, run_sql_definition

JOBS_WITH_SQL = [name for name in JOBS if name in sql_names()]
END_TO_END_JOBS = [
    name
    for name, job in JOBS.items()
    if "data_dir" in inspect.signature(job).parameters
    and ".stages." not in job.__module__
]


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name in END_TO_END_JOBS]
)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir), run_sql_definition(name, sample_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_multiple_partitions(
    spark, awkward_dir, name
):
    expected = run_sql_definition(name, awkward_dir)
    assert expected.num_rows
    with simulate_cluster(spark):
        assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    expected = run_sql_definition(name, empty_dir) if name in JOBS_WITH_SQL else []
    assert_same_rows(JOBS[name](spark, empty_dir), expected)

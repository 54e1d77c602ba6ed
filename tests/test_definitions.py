"""Verify that each job with a SQL definition returns the same result as its query."""

import pytest

from tallyroll.definitions import list_sql_jobs, load_job_sql
from tallyroll.jobs import JOBS
from tests.support.compare import assert_same_table, run_sql

CASES = [
    (case, job)
    for case in ("sample", "messy", "large", "empty")
    for job in list_sql_jobs()
]


@pytest.fixture(scope="module")
def outcomes(ahead, spark, as_if_large, data_dir, messy_source, empty_source):
    inputs = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "messy": (spark, messy_source),
        "large": (as_if_large, messy_source),
        "empty": (spark, empty_source),
    }

    def run_case(case, job):
        session, source = inputs[case]
        return JOBS[job](session, source).toArrow(), run_sql(load_job_sql(job), source)

    return ahead(test_job_matches_its_definition, run_case)


@pytest.mark.parametrize(("case", "job"), CASES)
def test_job_matches_its_definition(outcomes, case, job):
    actual, expected = outcomes[case, job].result()
    assert_same_table(actual, expected)
    assert (expected.num_rows == 0) == (case == "empty")

"""Verify that jobs match hand-computed results and clean up their intermediate tables."""

import inspect
from importlib import import_module

import pytest

from tallyroll.jobs import JOBS
from tallyroll.sources import workspace
from tests.examples import EXAMPLES
from tests.support.bank import Bank
from tests.support.compare import rows

for subject in ("ledger", "balances", "cards", "networks"):
    import_module(f"tests.examples.{subject}")

JOBS_WITH_OUTPUT = [
    name for name, job in JOBS.items() if "output" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def outcomes(ahead, spark, tmp_path_factory):
    def run_example(job):
        bank = Bank()
        expected = EXAMPLES[job].fill(bank)
        result_df = JOBS[job](spark, bank.write(tmp_path_factory.mktemp(job)))
        return rows(result_df, *EXAMPLES[job].columns), expected

    return ahead(test_job_gives_the_worked_result, run_example)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_gives_the_worked_result(outcomes, job):
    actual, expected = outcomes[job,].result()
    expected_approx = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert actual == expected_approx


@pytest.fixture(scope="module")
def leftovers(ahead, spark, messy_source, tmp_path_factory):
    session_dirs = {}
    original_shared_folder = workspace.shared_folder

    def run_job(job):
        session = spark.newSession()
        shared_dir = session_dirs[session] = tmp_path_factory.mktemp(f"shared-{job}")
        assert JOBS[job](session, messy_source).collect()
        return list(shared_dir.glob("*/step-*"))

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            workspace,
            "shared_folder",
            lambda s: session_dirs.get(s) or original_shared_folder(s),
        )
        yield ahead(test_job_that_stores_its_result_leaves_no_working_table, run_job)


@pytest.mark.parametrize(
    "job", [name for name in JOBS_WITH_OUTPUT if not name.startswith("stream_")]
)
def test_job_that_stores_its_result_leaves_no_working_table(leftovers, job):
    assert leftovers[job,].result() == []

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyroll.operators.segments import SEGMENT_ROWS_SETTING
from tallyroll.session import build_session
from tests.support.bank import Bank
from tests.support.messy import make_messy_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Local SparkSession with a large UTC offset, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Disable the optimizing JIT compiler, which only slows down the many short test queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyroll-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """SparkSession that exercises the large-input code paths with only a few hundred rows.

    Skewed keys are split into segments, and automatic broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def ahead(request) -> Iterator[Callable]:
    """Yield a function that submits each selected case of a parametrized test to a thread pool.

    On tables this small, runtime is dominated by query planning, which uses one core per job.
    """
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))

    def submit_cases(test_func: Callable, run_case: Callable) -> dict[tuple, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        return {tuple(case.values()): pool.submit(run_case, **case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return make_messy_bank(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return Bank().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def bank() -> Bank:
    return Bank()

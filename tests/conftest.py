import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from types import FunctionType
from typing import TypeAliasType

import pytest
from pyspark import cloudpickle

from tallyhouse import Warehouse, build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to run on"
    )


@pytest.fixture(scope="session", autouse=True)
def executors_lack_the_package():
    """Fail if any tallyhouse code is pickled by reference.

    Local workers can import the package, which would hide failures on executors that lack it.
    """
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_by_value_only(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(
            value, type | FunctionType | TypeAliasType
        ):
            assert not str(value.__module__).startswith("tallyhouse"), value
        return reduced

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.Pickler, "reducer_override", reduce_by_value_only)
        yield


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC so jobs that depend on the session time zone get wrong dates.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Disable the optimizing JIT compiler: its overhead isn't worth it for many tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig):
    return str(data_root / pytestconfig.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def result_of(spark, data_dir, request):
    """Provide a function that returns a job's cached Arrow result on the shared tables.

    Jobs that the selected tests are parametrized with are submitted up front and run concurrently.
    """
    pool = ThreadPoolExecutor(6)

    @cache
    def submit_job(job):
        return pool.submit(lambda: job(spark, data_dir).toArrow())

    for test in request.session.items:
        if "result_of" in test.fixturenames and "job" in test.fixturenames:
            submit_job(test.callspec.params["job"])
    yield lambda job: submit_job(job).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), base=str(tmp_path / "base"))

"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from flightlake.session import build_session
from flightlake.sources.folders import VersionedFolder
from flightlake.sources.warehouse import Warehouse
from tests.support.faults import stoppable_version
from tests.support.job_results import JobResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # An unusual time zone exposes code that assumes a UTC session.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # Enlarge the codegen cache, since compilation dominates runtime on tiny tables.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "new_version", stoppable_version)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def pool() -> Iterator[ThreadPoolExecutor]:
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark, sample_dir, pool) -> JobResults:
    return JobResults(spark, sample_dir, pool)


@pytest.fixture(params=["awkward", "sample"])
def results(request, awkward, sample) -> JobResults:
    """Return job results for each dataset, starting the jobs in the module's ``USED_JOBS`` in advance."""
    awkward.start(*request.module.USED_JOBS)
    sample.start(*request.module.USED_JOBS)
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Create an empty directory for input tables."""
    input_dir = tmp_path / "data"
    input_dir.mkdir()
    return str(input_dir)

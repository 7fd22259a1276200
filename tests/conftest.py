import contextlib
import os
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, settings
from pyspark import cloudpickle

from strataloom.session import build_session, temporary_settings
from tests.support import get_sample_data_dir

# Each Hypothesis example is an entire table, so a few examples give enough coverage.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")
cloudpickle.register_pickle_by_value(sys.modules["tests"])

# These settings only reduce per-task and per-query overhead, which dominates the runtime on tiny tables.
SMALL_DATA_SETTINGS = {"spark.buffer.pageSize": "1m", "spark.default.parallelism": "3"}
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Djdk.lang.Process.launchMechanism=VFORK"
os.environ.setdefault("SPARK_SUBMIT_OPTS", FAST_STARTUP_JVM_OPTIONS)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session with cross joins disabled, to expose time zone assumptions and implicit cross joins."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            **SMALL_DATA_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the ``query`` of each selected test in the module, four at a time, and yield the futures keyed by query."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(query, spark, data_dir)
        for query in (test.callspec.params["query"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with contextlib.ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles use all partitions, as they would on large data."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

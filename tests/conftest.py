"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from rxlake.session import build_session
from tests.awkward import make_edge_case_tables
from tests.side_by_side import run_modules_in_parallel
from tests.support import write_tables


def pytest_runtestloop(session):
    """Distribute test modules across `TEST_PROCESSES` processes; use the default loop for one process or module."""
    max_processes = int(os.environ.get("TEST_PROCESSES", min(4, os.cpu_count() // 2)))
    num_processes = min(max_processes, len({item.path for item in session.items}))
    if num_processes < 2 or session.testsfailed or session.config.option.collectonly:
        return None
    run_modules_in_parallel(session, num_processes)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rxlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test, and restore the original values afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and broadcast joins so that small inputs exercise the large-data code paths."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    configure("spark.rxlake.broadcastLimitBytes", "0")

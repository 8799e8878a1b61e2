"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from metricmill import build_session
from metricmill.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.tables import ALL_TABLES, write_edge_case_tables, write_part

# The test tables are too small to benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose any dependence on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of the test."""
    original = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths by disabling broadcasts and using many partitions."""
    configure(
        {
            BROADCAST_BYTES.key: 0,
            ROWS_PER_TASK.key: 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.optimizer.windowGroupLimitThreshold": 1,
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic tables with about 100,000 events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, and extreme or boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory containing an empty version of every table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        write_part(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def mounted(spark, tmp_path_factory):
    """Return a function that maps a local test path to a ViewFs URI only Hadoop can open."""
    root = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./data", root.as_uri()
    )
    return lambda path: f"viewfs://tests/data/{os.path.relpath(path, root)}"


@pytest.fixture
def output(tmp_path):
    """Return an unused output path."""
    return str(tmp_path / "output")

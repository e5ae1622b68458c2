"""Shared fixtures for Spark sessions and test datasets."""

import os
from pathlib import Path

import pytest

from readdress.queries.inputs import sandbox
from readdress.schema import ADDRESSES, CUSTOMERS, FEED
from readdress.session import get_session
from readdress.sources.tables import read_table
from tests import made_up


def _generated_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """A session with auto-broadcast and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def outgrown(spark):
    """A session with auto-broadcast enabled, but with a threshold that every table exceeds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(scope="session")
def generated_tables():
    """Path to the generated tables at the smallest scale factor."""
    return _generated_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    """Path to generated tables large enough to measure accuracy."""
    return _generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def largest_tables():
    """Path to generated tables large enough to measure recall on a rare class."""
    return _generated_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory):
    return made_up.write(tmp_path_factory.mktemp("small_shop"), made_up.small_shop())


@pytest.fixture(scope="session")
def feed(spark, small_shop):
    return read_table(spark, small_shop, FEED)


@pytest.fixture(scope="session")
def customers(spark, small_shop):
    return read_table(spark, small_shop, CUSTOMERS)


@pytest.fixture(scope="session")
def addresses(spark, small_shop):
    return read_table(spark, small_shop, ADDRESSES)


@pytest.fixture
def database(spark, small_shop):
    """An isolated per-test database backed by the ``small_shop`` tables."""
    return sandbox(spark, small_shop)

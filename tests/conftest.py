"""Shared fixtures: a Spark session, test data directories and an empty lead store."""

import os
from pathlib import Path

import pytest

from leadmill.session import build_session
from leadmill.sources.store import LeadStore
from tests import awkward
from tests.support import write_tables

JVM_OPTIONS = (
    # The test tables are too small to benefit from the higher JIT compilation tiers.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    # Use Java 17's default for machines without a locale to expose any dependence on the default charset.
    "-Dfile.encoding=US-ASCII",
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001+large,awkward,empty",
        help=(
            "what to run the whole-table checks on: folders in TEST_DATA_DIR, 'awkward' or 'empty'; "
            "with '+large' after a name, its tables are treated as if they were large"
        ),
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), scope="module"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return LeadStore(spark, str(tmp_path / "store"))

"""Shared Spark session and test data fixtures."""

import pytest

from postpulse.runtime import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_data_dir, write_tables

JAVA_OPTIONS = [
    # Simulate a machine with no locale set; text must not be corrupted there either.
    "-Dfile.encoding=US-ASCII",
    # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
]


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session in a time zone whose half-hour offset and DST must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def standard():
    return get_data_dir("sf0.01")


@pytest.fixture(params=["awkward", "standard"])
def data_dir(request):
    return request.getfixturevalue(request.param)

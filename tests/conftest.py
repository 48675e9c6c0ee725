import os
import uuid
from pathlib import Path

import pytest

from codeweft import Database, DatabaseStore, FolderStore
from codeweft.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Tests run thousands of tiny query plans once each, so the optimizing JIT compiler only adds overhead.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={spark_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.checkpoint.dir": str(spark_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    """Return the path to a realistic library of about a thousand code lists."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small library with many nulls, empty strings, duplicates, ties and cycles."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def library(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes the given tables to a temp directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def database() -> Database:
    """Return an embedded, in-memory Derby database that runs in the test JVM."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


@pytest.fixture(params=["folder", "database"])
def store(request, spark, out, database):
    if request.param == "folder":
        return FolderStore(spark, out / "store")
    return DatabaseStore(spark, database)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL configs for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast joins so small data is shuffled like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

import os
from pathlib import Path

import pytest

from crewledger.session import build_session
from crewledger.sources.tables import INPUT_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, write_input_file, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "crewledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["ordinary", "as_if_huge"])
def any_size(request, spark):
    """Yield the session with default settings, then with the large, skewed table paths forced."""
    with settings(spark, LARGE_TABLE_SETTINGS if request.param == "as_if_huge" else {}):
        yield spark


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_input_file(input_dir, table, [])
    return str(input_dir)


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Return the directory for a test's input tables."""
    return tmp_path / "in"


@pytest.fixture
def outbox(tmp_path) -> str:
    """Return the directory for a job's output tables."""
    return str(tmp_path / "out")

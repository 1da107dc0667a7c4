import os
from pathlib import Path

import pytest

from claimrisk.session import build_session
from tests import awkward_tables
from tests.support import large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), claims=900
    )


@pytest.fixture(scope="session")
def single_claim_data(tmp_path_factory) -> str:
    return awkward_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("single"), claims=1
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return awkward_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), claims=0
    )


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_either_size(request):
    """Run a test twice: once with the defaults and once with the large-data code paths forced on."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")

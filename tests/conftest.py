import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from adfunnel.operators.skew import MIN_CHUNK_ROWS_CONF
from adfunnel.session import build_session, overridden
from tests.awkward import write_edge_case_snapshot
from tests.builders import write_snapshot


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session that allows one retry per task, so tests can inject task failures."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session("adfunnel tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_pieces(spark) -> Iterator[None]:
    """Lower the hot key threshold so that even a few rows exercise the skew handling."""
    with overridden(spark, {MIN_CHUNK_ROWS_CONF: "4"}):
        yield


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample snapshot {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over realistic data with default settings and edge-case data with every hot key split."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_pieces")
    return request.getfixturevalue(f"{request.param}_dir")

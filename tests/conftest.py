import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hazecast.session import CHECKPOINT_DIR_KEY, build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a half-hour UTC offset and DST to expose time zone bugs."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", config)


@pytest.fixture(scope="module")
def pool(spark):
    """Yield a thread pool to precompute a module's queries, as one tiny query underuses the CPU."""
    executor = ThreadPoolExecutor(4, initializer=build_session)
    yield executor
    executor.shutdown(cancel_futures=True)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

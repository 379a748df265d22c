import os
import tempfile

import pytest

from tests.duckdb_check import duck_connection


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from auditspark.session import build_session

    checkpoint = tempfile.mkdtemp(prefix="auditspark-test-")
    session = build_session(
        "local[8]",
        "auditspark-tests",
        spark_sql_shuffle_partitions="8",
        spark_checkpoint_dir=checkpoint,
        spark_driver_memory="8g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="session")
def duck_sf0001(sf0001):
    return duck_connection(sf0001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="auditspark-scratch-")

import os

import pytest

from sediment.operators.scan import ROWS_PER_KEY_CONF
from sediment.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", partitions=4, app="sediment-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def every_key_crowded(spark):
    """Ordered scans cut every key, as they do with very large ones."""
    spark.conf.set(ROWS_PER_KEY_CONF, "0")
    yield
    spark.conf.unset(ROWS_PER_KEY_CONF)

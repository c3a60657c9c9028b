import os

import pytest

from fleetpulse.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("fleetpulse-tests", partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(data_root(), "odd")

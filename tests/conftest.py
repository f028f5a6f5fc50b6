"""Shared pytest fixtures for the Spark session and data directories."""

import os

import pytest

from civistrata.plans.layers.lake import Lake
from tests.support import get_local_spark


@pytest.fixture(scope="session")
def spark():
    return get_local_spark()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path))

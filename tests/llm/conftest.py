"""The folder of a scale of the test tables."""

import os

import pytest


@pytest.fixture(scope="session")
def data_root():
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)

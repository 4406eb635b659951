"""Shared fixtures: a local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from aeroplex.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="aeroplex-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aeroplex-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="aeroplex-test-out-")

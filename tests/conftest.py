"""Shared fixtures: one local Spark session per test run and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from countwise.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        app="countwise-tests",
        cores="4",
        shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="countwise-wh-")},
    )
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="countwise-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    """A new, empty folder for one test."""
    return tempfile.mkdtemp(prefix="countwise-test-")

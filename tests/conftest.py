"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from geoweave.session import build_session
    scratch = tempfile.mkdtemp(prefix="geoweave-test-")
    s = build_session("local[4]", shuffle_partitions=4,
                      **{"spark.sql.warehouse.dir": scratch + "/wh",
                         "spark.checkpoint.dir": scratch + "/ckpt"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(scratch + "/ckpt")
    yield s
    s.stop()


@pytest.fixture()
def store() -> str:
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="geoweave-store-")

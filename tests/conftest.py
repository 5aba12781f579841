"""Shared fixtures: one local Spark session and the dataset folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from rankpanel.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="rankpanel-test-ckpt-")
    s = build_session("rankpanel-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "8",
                            "spark.checkpoint.dir": ckpt,
                            "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s

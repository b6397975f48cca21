"""Test session: local Spark with few shuffle partitions, UTC, no UI."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from casewise.session import build_session

    ckpt = tempfile.mkdtemp(prefix="casewise-test-ckpt-")
    session = build_session(
        "casewise-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.ui.showConsoleProgress": "false",
              "spark.checkpoint.dir": ckpt,
              "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="casewise-test-")

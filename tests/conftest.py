"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live under the folder named by the TEST_DATA_DIR environment
variable (it holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from spamdex.session import build_session


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="spamdex-tests-")
    session = build_session(
        "spamdex-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_dir() / "odd")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)

"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from chatlens.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="chatlens-tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="chatlens-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)

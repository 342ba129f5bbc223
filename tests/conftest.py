"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the table sets ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and, when present, ``odd``: a small set with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from plateflow.session import build_session


def data_dir(name: str) -> str:
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {name}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="plateflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request) -> str:
    """The smallest regular table set, then the dirty one."""
    return data_dir(request.param)

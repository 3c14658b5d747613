"""Shared fixtures: one local Spark session in UTC, and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from clientpulse.session import build_session

    scratch = tempfile.mkdtemp(prefix="clientpulse-tests-")
    s = build_session(
        "local[4]",
        app="clientpulse-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=scratch,
        spark__driver__memory="4g",
    )
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="clientpulse-case-")

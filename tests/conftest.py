"""Shared fixtures: one local Spark session and the folders of sample tables.

Sample tables live in the folder named by the TEST_DATA_DIR environment variable, which
holds one sub-folder per scale (sf0.001, sf0.01, sf0.1).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fxloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8, app="fxloom-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fxloom-test-ckpt-"))
    yield s
    s.stop()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")

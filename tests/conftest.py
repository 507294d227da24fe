"""Shared fixtures: one local Spark session, the data folders, and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from .support import duck_for, local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    yield local_session()


@pytest.fixture(scope="session")
def folder() -> str:
    return SF


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return ODD


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def duck():
    return duck_for(SF)

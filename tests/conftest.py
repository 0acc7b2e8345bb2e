"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from seatcast.session import build_session


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=str(checkpoint))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str | None:
    odd = data_root() / "odd"
    return str(odd) if odd.exists() else None

"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os

import pytest

from trackyard.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    wh = tmp_path_factory.mktemp("warehouse")
    s = build_session(
        "local[4]",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": str(ckpt), "spark.sql.warehouse.dir": str(wh)},
    )
    yield s
    s.stop()

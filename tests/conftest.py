"""Shared fixtures: a local Spark session, sample tables and small edge-case survey datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablewash.operators import lookup
from tablewash.session import build_session
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes code that treats timezone-naive timestamps as instants.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings | {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, small_data) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), like=small_data
    )


@pytest.fixture
def no_broadcast(monkeypatch):
    """Force every lookup to use the code path for tables too large to broadcast."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)

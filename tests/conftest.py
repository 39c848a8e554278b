"""Shared fixtures: one local Spark session and DuckDB views over the input tables."""

from __future__ import annotations

import os

import pytest

from podium.session import build_session
from podium.sources.tables import INPUT_TABLES


def data_dir(name: str) -> str:
    """A folder of input tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, odd, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="podium-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(base: str):
    """A DuckDB connection with one view per input table of ``base``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con

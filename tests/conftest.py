"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

from wattline.session import build_session
from wattline.sources.tables import TABLE_NAMES, table_path


os.environ["TZ"] = "UTC"
time.tzset()


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wattline-test-")
    session = build_session(
        master="local[*]", app="wattline-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con

"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest

from effectlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="effectlab-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=8, app="effectlab-tests",
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    return value


def same_rows(expected, got, digits: int = 6) -> bool:
    a = sorted((tuple(normalize(v, digits) for v in r) for r in expected), key=repr)
    b = sorted((tuple(normalize(v, digits) for v in r) for r in got), key=repr)
    return a == b

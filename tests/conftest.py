"""Shared fixtures: one local Spark session and the test-table folder.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with NULLs and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from acuity.session import build_session, ensure_checkpoint_root


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="acuity-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_root(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(data_dir: str):
    """DuckDB connection with every table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(rows) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded to 6 places, for order-free comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)

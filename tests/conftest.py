"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from sensorwatch.session import build_session

    scratch = tempfile.mkdtemp(prefix="sensorwatch-tests-")
    session = build_session(
        "sensorwatch-tests", master="local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch,
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            import datetime as dt
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df) -> Counter:
    """Spark rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sensor_messages", "sensor_readings", "threshold_profiles"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """Same multiset of rows; floats that differ only by summation order still match."""
    got, want = rows_of(df), duckdb_rows(tables_dir, sql)
    missing, extra = want - got, got - want
    extra_rows = list(extra.elements())
    unmatched = []
    for row in missing.elements():
        for i, cand in enumerate(extra_rows):
            if len(cand) == len(row) and all(_close(a, b) for a, b in zip(row, cand)):
                del extra_rows[i]
                break
        else:
            unmatched.append(row)
    assert not unmatched and not extra_rows, (
        f"{len(unmatched)} rows missing, {len(extra_rows)} extra; "
        f"missing e.g. {unmatched[:3]}; extra e.g. {extra_rows[:3]}")

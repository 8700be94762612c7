"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

Test tables come from the folder named by TEST_DATA_DIR (holding sf0.001,
sf0.01 and sf0.1).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tidewater.session import local_session


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4)
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, round(float(v), 6))
                 if isinstance(v, (int, float)) else (3, str(v)) for v in row)


def rows_equal(left, right, rel=1e-7, abs_tol=1e-9):
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(sorted(left, key=_key), sorted(right, key=_key)):
        for x, y in zip(a, b):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"{a} != {b}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def assert_matches_sql(df, sql: str, base: str, rel=1e-7, abs_tol=1e-9):
    """Spark result equals the DuckDB result of ``sql`` (as a multiset)."""
    cols = df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    res = duck(base).execute(sql)
    names = [d[0] for d in res.description]
    assert set(cols) == set(names), f"columns differ: {cols} vs {names}"
    right = [tuple(_norm(dict(zip(names, r))[c]) for c in cols) for r in res.fetchall()]
    ok, msg = rows_equal(left, right, rel, abs_tol)
    assert ok, msg

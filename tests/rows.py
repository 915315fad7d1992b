"""Row comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("terminal_otp", "customer_journey", "trains_delayed", "wait_assessment", "mdbf",
          "stations", "station_ridership", "service_events", "landed_rows")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9, key_cols=None):
    """Multiset equality of two row lists; floats compare with a tolerance.

    Rows are matched by their non-float columns (``key_cols`` positions when
    given), so tiny float differences do not disturb the pairing.
    """
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if key_cols is None and actual:
        key_cols = [i for i, v in enumerate(actual[0]) if not isinstance(v, float)]

    def k(r):
        return _key([r[i] for i in key_cols]) + _key([round(v, 6) if isinstance(v, float) and not math.isnan(v)
                                                      else v for v in r])

    for a, e in zip(sorted(actual, key=k), sorted(expected, key=k)):
        assert len(a) == len(e)
        for i, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, rel, abs_tol), f"column {i}: {x!r} != {y!r}\n{a}\n{e}"

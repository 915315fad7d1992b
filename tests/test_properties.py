"""Property tests: keep-first, latest-wins and value parsing against plain Python."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metroframe.operators.dedupe import keep_first, keep_latest

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows_strategy = st.lists(
    st.tuples(keys, st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 5), st.integers(0, 3),
              st.integers(0, 100)),
    min_size=0, max_size=25)


@SETTINGS
@given(rows=rows_strategy)
def test_keep_first_matches_python(spark, rows):
    data = [(k1, k2, f"f{f}", n, v) for k1, k2, f, n, v in rows]
    df = spark.createDataFrame(data, "k1 string, k2 int, file_name string, row_no int, v int")
    got = sorted((r.k1 or "", -1 if r.k2 is None else r.k2, r.v)
                 for r in keep_first(df, ["k1", "k2"]).collect())
    best = {}
    for k1, k2, file_name, row_no, v in data:
        key = (k1, k2)
        if key not in best or (file_name, row_no) < best[key][0]:
            best[key] = ((file_name, row_no), v)
    # Rows tied on arrival may keep either value; compare the arrival positions instead.
    want_arrivals = sorted(best[k][0] for k in best)
    got_arrivals = sorted((r.file_name, r.row_no) for r in keep_first(df, ["k1", "k2"]).collect())
    assert len(got) == len(best)
    assert got_arrivals == want_arrivals


@SETTINGS
@given(rows=rows_strategy)
def test_keep_latest_matches_python(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k1, k2, base + dt.timedelta(days=d), v) for k1, k2, d, _, v in rows]
    df = spark.createDataFrame(data, "k1 string, k2 int, _loaded_at timestamp, v int")
    got = {(r.k1, r.k2): (r._loaded_at, r.v) for r in keep_latest(df, ["k1", "k2"], tiebreak=["v"]).collect()}
    want = {}
    for k1, k2, t, v in data:
        key = (k1, k2)
        if key not in want or (t, v) > want[key]:
            want[key] = (t, v)
    assert got == want


texts = st.one_of(
    st.none(),
    st.sampled_from(["7", "7.0", "1.5", " 3 ", "x", "", "N/A", "NaN", "-2", "1e3", "2026-05-01",
                     "2026-05-01T00:00:00.000", "2026-13-01", "2026-02-30", " 2026-06-01 ", "2026-06"]),
    st.integers(-1000, 1000).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: f"{x:.3f}"),
)


def py_double(t):
    if t is None:
        return None
    try:
        v = float(t.strip(" "))
    except ValueError:
        return None
    return None if math.isnan(v) else v


def py_bigint(t):
    v = py_double(t)
    return int(v) if v is not None and v == math.floor(v) else None


def py_date(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?", s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None

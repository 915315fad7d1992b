"""Stops in the middle of a write, and inputs that used to be read wrongly.  All rows are made up."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from metroframe.functions import stats
from metroframe.operators.serving import best_worst_month
from metroframe.plans.merge import CurrentState
from metroframe.sources.files import read_csv_files
from metroframe.sources.tables import read_raw, versions


def test_stopped_merge_keeps_the_old_state(spark, sf001, tmp_path, monkeypatch):
    state = CurrentState(spark, str(tmp_path / "state"), "terminal_otp")
    raw = read_raw(spark, sf001, "terminal_otp")
    state.merge(raw.where("month < '2020-01-01'"), dt.datetime(2020, 1, 1))
    before = state.read().count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(state.versions, "publish", stop)
        try:
            state.merge(raw, dt.datetime(2021, 1, 1))
        except RuntimeError:
            pass
    assert state.read().count() == before and state.last_merged() == dt.datetime(2020, 1, 1)


def test_csv_files_with_different_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Month,Line\n2026-01-01,A\n")
    (tmp_path / "b.csv").write_text("Line,Month\nB,2026-02-01\n")
    rows = read_csv_files(spark, str(tmp_path), "terminal_otp").select(F.get_json_object("payload", "$.line"), F.get_json_object("payload", "$.month"))
    assert sorted(map(tuple, rows.collect())) == [("A", "2026-01-01"), ("B", "2026-02-01")]


def test_fit_does_not_depend_on_units():
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(50), rng.normal(size=(50, 3))])
    y = x @ [1, 2, 3, 4] + rng.normal(size=50)
    for scale in (1, 1e4, 1e8):
        m = np.column_stack([x * [1, scale, 1, 1], y])
        assert np.allclose(stats.fit_with_intercept(m.T @ m) * [1, scale, 1, 1], np.linalg.lstsq(x, y, rcond=None)[0])


def test_months_without_a_date_cannot_win(spark):
    rows = [(None, 99.0), (dt.date(2026, 1, 1), 80.0), (dt.date(2026, 1, 1), 90.0), (dt.date(2026, 2, 1), 70.0), (dt.date(2026, 3, 1), None)]
    r = best_worst_month(spark.createDataFrame(rows, "period date, overall_otp_pct double")).first()
    assert tuple(r) == (3, "2026-01", 85.0, "2026-02", 70.0)

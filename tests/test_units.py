"""Unit cases on small frames built here, including odd rows."""

import datetime as dt
import json
import math

import pytest

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators import anomalies as A
from metroframe.operators import forecast as FC
from metroframe.operators import marts as M
from metroframe.operators import quality as Q
from metroframe.operators import staging as S
from metroframe.operators.dedupe import keep_latest


def test_registry_invariants():
    for name, ds in spec.DATASETS.items():
        assert ds.name == name
        assert set(ds.key) <= set(ds.column_names)
        if ds.date_column:
            assert ds.date_column in ds.column_names
    assert len(spec.LINE_CODES) == 28


def test_keep_latest_null_keys_equal(spark):
    df = spark.createDataFrame([(None, 1, dt.datetime(2020, 1, 1)), (None, 2, dt.datetime(2021, 1, 1)),
                                ("a", 3, dt.datetime(2020, 1, 1))], "k string, v int, _loaded_at timestamp")
    rows = sorted((r.k or "", r.v) for r in keep_latest(df, ["k"]).collect())
    assert rows == [("", 2), ("a", 3)]


def test_keep_latest_grouped_keeps_the_same_rows(spark):
    t = dt.datetime(2020, 1, 1)
    nan = float("nan")
    df = spark.createDataFrame(
        [(None, 1, 1.0, t), (None, None, 2.0, t), ("a", 1, nan, t), ("a", 1, 9.0, t), ("a", 2, None, None), ("b", None, 3.0, t),
         ("b", None, None, t), ("c", 4, None, None), ("c", 4, None, None)], "k string, v int, w double, _loaded_at timestamp")
    kept = [sorted(map(repr, keep_latest(df, ["k"], ["v", "w"], grouped=g).collect())) for g in (False, True)]
    assert kept[0] == kept[1] and len(kept[0]) == 4
    none = keep_latest(df.where("k = 'd'"), ["k"], ["v"], grouped=True)
    assert none.columns == df.columns and none.count() == 0


def _stations(spark, rows):
    ds = spec.DATASETS["stations"]
    return spark.createDataFrame(rows, ds.schema(with_loaded_at=True))


def test_stage_stations_edges(spark):
    t = dt.datetime(2026, 1, 1)

    def row(stop, borough, routes, ada, lat=40.0):
        return (stop, 1, 2, "B", "x", "Stop", borough, "FALSE", routes, "Subway", lat, -73.0, "N", "S", ada, t)

    df = _stations(spark, [row("a", "M", "3 1", "1"), row("b", "Zz", " 3", "n/a"), row("c", None, "", "1.0"),
                           row("d", "SI", None, "2"), row("e", "Q", "A", "0", lat=None)])
    got = {r.gtfs_stop_id: r for r in S.stage_stations(df).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert (got["a"].primary_route, got["a"].borough, got["a"].ada) == ("3", "Manhattan", 1)
    assert (got["b"].primary_route, got["b"].borough, got["b"].ada) == ("", "Zz", None)
    assert (got["c"].primary_route, got["c"].borough, got["c"].ada) == ("", None, None)
    assert (got["d"].primary_route, got["d"].borough, got["d"].ada) == (None, "Staten Island", 2)


def _delays(spark, rows):
    return spark.createDataFrame(rows, "line_name string, period date, reporting_category string, delays double")


def test_delay_causes_null_category_counts_in_totals(spark):
    p = dt.date(2024, 1, 1)
    df = _delays(spark, [("1", p, "A", 30.0), ("1", p, None, 10.0), ("2", p, "A", 60.0), ("1", None, "A", 5.0)])
    got = {(r.line_name, r.reporting_category): r for r in M.delay_causes(df).collect()}
    assert set(got) == {("1", "A"), ("2", "A")}
    assert got[("1", "A")].pct_of_line_month == 75.0
    assert got[("1", "A")].pct_of_system_month == 90.0


def test_delay_analysis_zero_previous_and_ties(spark):
    rows = [("1", dt.date(2024, m, 1), "A", v) for m, v in [(1, 0.0), (2, 4.0), (3, 3.0)]] + \
           [("2", dt.date(2024, 3, 1), "A", 3.0)]
    got = {(r.line_name, r.period.month): r for r in M.delay_analysis(_delays(spark, rows)).collect()}
    assert got[("1", 2)].mom_pct_change is None
    assert got[("1", 3)].mom_pct_change == -25.0
    assert got[("1", 3)].rolling_3mo_avg_delays == round(7 / 3, 1)
    assert got[("1", 3)].delay_severity_rank == 1 and got[("2", 3)].delay_severity_rank == 1


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-93.75,), (2.5,)], "x double")
    got = [tuple(r) for r in df.select(X.round_half_up("x", 2), X.round_half_up("x", 1),
                                       X.round_half_up("x", 0)).collect()]
    assert got == [(1.01, 1.0, 1.0), (0.13, 0.1, 0.0), (-93.75, -93.8, -94.0), (2.5, 2.5, 3.0)]


def _mart(spark, values, line="L"):
    rows = [(line, dt.date(2020 + i // 12, i % 12 + 1, 1), "A DIVISION", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_name string, period date, division string, otp_pct double")


def test_robust_z_flags_outlier(spark):
    rows = A.robust_z(_mart(spark, [90, 91, 89, 90.5, 40, 90.2, 89.8])).collect()
    z = {r.otp_pct: r.z for r in rows}
    assert z[40.0] < -3.5
    assert all(abs(v) < 3.5 for k, v in z.items() if k != 40.0)


def test_robust_z_no_spread(spark):
    assert [r.z for r in A.robust_z(_mart(spark, [88, 88, 88, 88])).collect()] == [0.0] * 4


def test_robust_z_approx_close_to_exact(spark):
    mart = _mart(spark, [float(v % 17) for v in range(200)])
    exact = {r.period: r.median_otp for r in A.robust_z(mart).collect()}
    approx = {r.period: r.median_otp for r in A.robust_z_approx(mart).collect()}
    values = sorted(float(v % 17) for v in range(200))
    for p, m in approx.items():
        rank = values.index(m) + 1
        assert abs(rank - 100) <= 0.01 * 200 + 1 or abs(m - exact[p]) < 1e-9


def test_anomaly_flag_matches_exact_month(spark):
    scored = A.robust_z(_mart(spark, [90, 91, 89, 90.5, 40, 90.2, 89.8]))
    events = spark.createDataFrame([("2020-05", "Made-up event"), ("2020-06", "Other")],
                                   "month string, description string")
    rows = A.flag(scored, events).collect()
    assert len(rows) == 1 and rows[0].anomaly_rank == 1 and rows[0].event == "Made-up event"


@pytest.mark.parametrize("truth,pred,mae,rmse", [
    ([80, 82, 78], [80, 82, 78], 0.0, 0.0),
    ([10, 20, 30], [12, 18, 33], 7 / 3, math.sqrt(17 / 3)),
])
def test_error_metrics(spark, truth, pred, mae, rmse):
    rows = [("L", i, float(t), float(p), float(p), True) for i, (t, p) in enumerate(zip(truth, pred))]
    df = spark.createDataFrame(rows, FC.BACKTEST_SCHEMA)
    r = FC.holt_winters_backtest(df).first()
    assert math.isclose(r.hw_mae, mae, abs_tol=1e-12) and math.isclose(r.hw_rmse, rmse, abs_tol=1e-12)


def test_holt_winters_beats_naive_on_trending_seasonal_series():
    import numpy as np
    t = np.arange(60)
    y = 50 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 12)
    hw_err, naive_err = [], []
    for step in range(9, 0, -1):
        train, truth = y[:-step], y[-step]
        hw_err.append(abs(FC.fit_holt_winters(train)(1)[0] - truth))
        naive_err.append(abs(train[-12] - truth))
    assert np.mean(hw_err) < np.mean(naive_err)


def test_quality_suite_counts(spark):
    t = dt.datetime(2024, 2, 1)
    rows = [(dt.date(2024, 1, 1), "A DIVISION", "1", 1, 1.0, 1.0, 0.5, t),
            (dt.date(2024, 1, 1), "A DIVISION", "zz", 1, 1.0, 1.0, 1.5, t),
            (None, "A DIVISION", None, 1, 1.0, 1.0, float("nan"), t),
            (dt.date(2024, 3, 1), "A DIVISION", "1 ", 2, 1.0, 1.0, None, t)]
    df = spark.createDataFrame(rows, spec.DATASETS["terminal_otp"].schema(with_loaded_at=True))
    got = {r.check_id: (r.failed_rows, r.success) for r in Q.evaluate_suite(df, "terminal_otp").collect()}
    assert got["terminal_otp.not_null.line"] == (1, False)
    assert got["terminal_otp.not_null.month"] == (1, False)
    assert got["terminal_otp.not_null.terminal_on_time_performance"] == (2, False)
    assert got["terminal_otp.between.terminal_on_time_performance"] == (1, False)
    assert got["terminal_otp.in_set.line"] == (2, False)
    assert got["terminal_otp.row_count"] == (4, False)
    assert got["terminal_otp.pair._loaded_at"] == (2, False)
    summary = Q.suite_summary(Q.evaluate_suite(df, "terminal_otp")).first()
    assert summary.n_checks == 7 and summary.failed_checks[:2] == ["not_null", "not_null"]


def test_holt_winters_exact_on_noiseless_series():
    import numpy as np
    t = np.arange(48)
    y = 50 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 12)
    fc = FC.fit_holt_winters(y[:-6])(6)
    assert np.allclose(fc, y[-6:], atol=1e-6)


@pytest.mark.parametrize("alpha, beta, gamma", [(0.3, 0.1, 0.2), (0.1, 0.02, 0.05), (0.5, 0.3, 0.4), (0.8, 0.1, 0.1)])
def test_holt_winters_fits_noisy_series_as_well_as_its_true_weights(alpha, beta, gamma):
    import numpy as np
    noise = np.random.default_rng(5).normal(0, 1.5, 60)
    level, trend, season, y = 80.0, 0.1, list(5 * np.sin(np.arange(12) * np.pi / 6)), []
    error = 0.0
    for t, e in enumerate(noise):
        i, guess = t % 12, level + trend
        y.append(guess + season[i] + e)
        error += e * e  # of the true weights from the true start
        new = alpha * (y[-1] - season[i]) + (1 - alpha) * guess
        trend = beta * (new - level) + (1 - beta) * trend
        season[i] = gamma * (y[-1] - new) + (1 - gamma) * season[i]
        level = new
    assert FC.fit_states(np.array(y))[0] <= error


def test_enforce_gate_raises_on_failed_check(spark):
    from metroframe.plans.quality import enforce_gate
    ok = spark.createDataFrame([("t.not_null.x", "t", 0, True)], "check_id string, table_name string, "
                                                                 "failed_rows bigint, success boolean")
    assert enforce_gate(ok) is ok
    bad = spark.createDataFrame([("t.not_null.x", "t", 3, False)], ok.schema)
    with pytest.raises(Q.QualityGateError):
        enforce_gate(bad)

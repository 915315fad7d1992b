"""Studies against brute-force NumPy / plain Python versions on the sample tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroframe.functions import stats
from metroframe.operators import drivers as DR
from metroframe.operators import forecast as FC
from metroframe.plans import dashboard, studies
from metroframe.plans.layers import Layers


@pytest.fixture(scope="module")
def panel_rows(spark, sf001):
    return studies.drivers_panel(spark, sf001).collect()


def test_t_distribution_p_value():
    assert math.isclose(stats.t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(stats.t_two_sided_p(0.0, 5), 1.0)


def test_regression_matches_numpy(spark, sf001, panel_rows):
    y = np.array([r.otp_pct for r in panel_rows])
    x = np.array([[getattr(r, f) for f in DR.FEATURES] for r in panel_rows])
    z = (x - x.mean(0)) / x.std(0)
    design = np.column_stack([np.ones(len(y)), z])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    sigma2 = resid @ resid / (len(y) - 4)
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sigma2)
    got = {r.feature: r for r in studies.drivers_regression(spark, sf001).collect()}
    for i, f in enumerate(DR.FEATURES):
        assert math.isclose(got[f].std_coef, coef[i + 1], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[f].corr_with_otp, np.corrcoef(x[:, i], y)[0, 1], rel_tol=1e-6, abs_tol=1e-9)
        t = coef[i + 1] / se[i + 1]
        assert math.isclose(got[f].p_value, stats.t_two_sided_p(t, len(y) - 4), rel_tol=1e-5, abs_tol=1e-9)
        assert math.isclose(got[f].r_squared, r2, rel_tol=1e-6, abs_tol=1e-9)
        assert got[f].n_observations == len(y)
    ranks = sorted(DR.FEATURES, key=lambda f: -abs(got[f].std_coef))
    assert [got[f].driver_rank for f in ranks] == [1, 2, 3]


def test_cross_validation_matches_numpy(spark, sf001):
    panel = studies.drivers_panel(spark, sf001)
    rows = panel.select(DR.fold_of(("line_name", "period"), 5).alias("fold"), *DR.FEATURES, DR.TARGET).collect()
    folds = np.array([r.fold for r in rows])
    x = np.array([[getattr(r, f) for f in DR.FEATURES] for r in rows])
    y = np.array([getattr(r, DR.TARGET) for r in rows])
    r2s = []
    for k in sorted(set(folds)):
        tr, te = folds != k, folds == k
        a = np.column_stack([np.ones(tr.sum()), x[tr]])
        coef, *_ = np.linalg.lstsq(a, y[tr], rcond=None)
        pred = np.column_stack([np.ones(te.sum()), x[te]]) @ coef
        r2s.append(1 - ((y[te] - pred) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum())
    got = studies.drivers_cv_r2(spark, sf001).first()
    assert got.n_folds == len(r2s)
    for a, b in zip(got.fold_r_squared, r2s):
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(got.cv_r_squared_mean, np.mean(r2s), rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(got.cv_r_squared_std, np.std(r2s), rel_tol=1e-6, abs_tol=1e-6)


def _series(spark, data_dir):
    rows = (Layers(spark, data_dir).mart_line_reliability
            .where("period >= date'2021-07-01'").select("line_name", "period", "division", "otp_pct").collect())
    by_line = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.line_name or "", r.period, r.division or "", r.otp_pct)):
        by_line[r.line_name].append(r.otp_pct)
    return by_line


def test_seasonal_naive_matches_python(spark, sf001):
    expected = {}
    for line, xs in _series(spark, sf001).items():
        n = len(xs)
        if n < 33:
            continue
        errs = [xs[n - s] - xs[n - s - 12] for s in range(1, 10)]
        expected[line] = (n, np.mean(np.abs(errs)), math.sqrt(np.mean(np.square(errs))))
    got = {r.line_name: r for r in studies.seasonal_naive_backtest(spark, sf001).collect()}
    assert set(got) == set(expected)
    for line, (n, mae, rmse) in expected.items():
        assert got[line].n_points == n
        assert math.isclose(got[line].naive_mae, mae, rel_tol=1e-9)
        assert math.isclose(got[line].naive_rmse, rmse, rel_tol=1e-9)


def test_holt_winters_backtest_per_step(spark, sf001):
    series = _series(spark, sf001)
    steps = FC.holt_winters_steps(FC.series(Layers(spark, sf001).mart_line_reliability)).collect()
    assert len(steps) == 9 * sum(1 for xs in series.values() if len(xs) >= 33)
    for r in steps:
        xs = series[r.line_name]
        train = np.array(xs[: len(xs) - r.step])
        assert r.truth == xs[len(xs) - r.step]
        assert r.naive_pred == train[-12]
        if r.fit_ok:
            assert math.isclose(r.hw_pred, FC.fit_holt_winters(train)(1)[0], rel_tol=1e-9)


def test_holt_winters_fits_are_dealt_to_several_tasks(spark):
    rows = [(line, pos, 36, 80.0 + pos % 12 + len(line)) for line in ("A", "BB", "CCC", "DDDD", "E", "F", "G", "H") for pos in range(1, 37)]
    series = spark.createDataFrame(rows, "line_name string, pos int, n long, x double")
    assert FC.holt_winters_steps(series).select(F.spark_partition_id()).distinct().count() > 1


def test_robust_z_matches_numpy(spark, sf001):
    rows = dashboard.otp_robust_z(spark, sf001).collect()
    by_line = defaultdict(list)
    for r in rows:
        by_line[r.line_name].append(r.otp_pct)
    for r in rows:
        xs = np.array(by_line[r.line_name])
        med = np.median(xs)
        mad = np.median(np.abs(xs - med))
        z = 0.0 if mad == 0 else 0.6745 * (r.otp_pct - med) / mad
        assert math.isclose(r.median_otp, med, abs_tol=1e-9)
        assert math.isclose(r.z, z, rel_tol=1e-9, abs_tol=1e-9)


def test_anomalies_and_summary_agree(spark, sf001):
    flagged = dashboard.otp_anomalies(spark, sf001).collect()
    summary = dashboard.anomaly_summary(spark, sf001).first()
    assert summary.n_flagged == len(flagged)
    assert summary.n_matched_to_events == sum(1 for r in flagged if r.event is not None)
    assert [r.anomaly_rank for r in flagged] == sorted(r.anomaly_rank for r in flagged)
    zs = [r.z for r in sorted(flagged, key=lambda r: r.anomaly_rank)]
    assert zs == sorted(zs)


def test_published_documents_round_trip(spark, sf001, tmp_path):
    statuses = dict(studies.publish_studies(spark, sf001, str(tmp_path)))
    assert statuses == {"drivers": "ok", "forecast": "ok", "anomalies": "ok", "recovery": "ok"}
    rows = studies.insights(spark, str(tmp_path)).collect()
    sections = {r.section for r in rows}
    assert sections == {"driver", "forecast", "anomaly"}
    assert sum(1 for r in rows if r.section == "anomaly") <= 12
    assert studies.insights(spark, str(tmp_path / "missing")).count() == 0


def test_backtest_summary_is_macro_mean(spark, sf001):
    per_line = studies.holt_winters_backtest(spark, sf001).collect()
    s = studies.forecast_backtest_summary(spark, sf001).first()
    assert s.n_lines == len(per_line)
    for col in ("hw_mae", "hw_rmse", "naive_mae", "naive_rmse"):
        assert math.isclose(getattr(s, col), np.mean([getattr(r, col) for r in per_line]), rel_tol=1e-12)
    assert s.hw_wins == sum(r.hw_mae < r.naive_mae for r in per_line)
    naive = {r.line_name: r for r in studies.seasonal_naive_backtest(spark, sf001).collect()}
    for r in per_line:
        assert math.isclose(r.naive_mae, naive[r.line_name].naive_mae, rel_tol=1e-12)


def test_forward_forecast_refits_the_chosen_line(spark, sf001):
    series = _series(spark, sf001)
    eligible = sorted(line for line, xs in series.items() if len(xs) >= 33)
    chosen = "7" if "7" in eligible else eligible[0]
    rows = sorted(studies.forward_forecast(spark, sf001).collect(), key=lambda r: r.horizon)
    assert {r.line_name for r in rows} == {chosen} and [r.horizon for r in rows] == list(range(1, 7))
    expected = FC.fit_holt_winters(np.array(series[chosen]))(6)
    assert [r.forecast_otp_pct for r in rows] == [round(float(v), 1) for v in expected]
    assert len({r.month for r in rows}) == 6


def test_approximate_robust_z_within_rank_error(spark, sf001):
    rows = dashboard.otp_robust_z_approx(spark, sf001).collect()
    by_line = defaultdict(list)
    for r in rows:
        by_line[r.line_name].append(r)
    for line, rs in by_line.items():
        xs = sorted(r.otp_pct for r in rs)
        n = len(xs)
        m = rs[0].median_otp
        assert all(r.median_otp == m for r in rs)
        ranks = [i + 1 for i, v in enumerate(xs) if v == m]
        assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= 0.01 * n + 1


def test_model_tests_agree_with_single_tests(spark, sf001):
    from metroframe.plans import quality
    all_tests = {(r.test_type, r.test_id): r.failures for r in quality.model_tests(spark, sf001).collect()}
    assert len(all_tests) == 53
    for r in quality.test_not_null(spark, sf001).collect():
        assert all_tests[("not_null", r.test_id)] == r.failed_rows
    for r in quality.test_unique_keys(spark, sf001).collect():
        assert all_tests[("unique", f"{r.model}.{r.key_expr}")] == r.duplicate_keys
    for r in quality.test_accepted_values(spark, sf001).collect():
        assert all_tests[("accepted_values", r.test_id)] == r.failed_rows
    assert all_tests[("singular", "assert_valid_otp_fraction")] == quality.otp_fraction_violations(spark, sf001).count()

"""Dashboard queries against plain-Python versions over the collected marts."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from metroframe.plans import dashboard
from metroframe.plans.layers import Layers


@pytest.fixture(scope="module")
def marts(spark, sf001):
    layers = Layers(spark, sf001)
    return {
        "lr": layers.mart_line_reliability.collect(),
        "tt": layers.mart_time_trends.collect(),
        "dc": layers.mart_delay_causes.collect(),
        "rr": layers.mart_ridership_recovery.collect(),
    }


def test_filter_laws(spark, sf001, marts):
    everything = dashboard.reliability_filtered(spark, sf001).count()
    assert everything == len(marts["lr"])
    periods = [r.period for r in marts["lr"] if r.period is not None]
    full = dashboard.reliability_filtered(spark, sf001, start=min(periods), end=max(periods)).count()
    assert full == sum(1 for r in marts["lr"] if r.period is not None)
    some = dashboard.reliability_filtered(spark, sf001, lines=["1", "2"], start="2020-01-01",
                                          end="2020-12-01").collect()
    assert all(r.line_name in ("1", "2") and r.period.year == 2020 for r in some)
    assert len(some) == sum(1 for r in marts["lr"] if r.line_name in ("1", "2")
                            and r.period is not None and r.period.year == 2020)


def test_kpi_snapshot_and_ranking(spark, sf001, marts):
    latest = max(r.period for r in marts["lr"] if r.period is not None)
    rows = [r for r in marts["lr"] if r.period == latest]
    kpi = dashboard.kpi_snapshot(spark, sf001).first()
    assert kpi.latest_period == latest
    assert math.isclose(kpi.avg_otp_pct, sum(r.otp_pct for r in rows) / len(rows), rel_tol=1e-12)
    assert kpi.worst_otp_pct == min(r.otp_pct for r in rows)
    assert kpi.worst_line in {r.line_name for r in rows if r.otp_pct == kpi.worst_otp_pct}
    ranking = sorted(dashboard.line_ranking_latest(spark, sf001).collect(), key=lambda r: r.ranking)
    assert [r.otp_pct for r in ranking] == sorted(r.otp_pct for r in rows)
    assert all(r.lines_in_view == len({x.line_name for x in rows}) for r in ranking)
    detail = sorted(dashboard.latest_month_detail(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.line_health_score for r in detail] == sorted((r.line_health_score for r in rows), reverse=True)


def test_kpi_snapshot_empty_view(spark, sf001):
    assert dashboard.kpi_snapshot(spark, sf001, lines=["no such line"]).count() == 0


def test_heatmap(spark, sf001, marts):
    months = ["2024-01", "2024-02", "2024-03"]
    grid = {r.line_name: r for r in dashboard.otp_heatmap_pivot(spark, sf001, months=months).collect()}
    cells = defaultdict(list)
    for r in marts["tt"]:
        if r.period is not None and r.period.strftime("%Y-%m") in months and r.overall_otp_pct is not None:
            cells[(r.line_name, r.period.strftime("%Y-%m"))].append(r.overall_otp_pct)
    lines = {r.line_name for r in marts["tt"] if r.period is not None and r.period.strftime("%Y-%m") in months}
    assert set(grid) == lines
    for line, row in grid.items():
        for m in months:
            vals = cells.get((line, m))
            got = row["m" + m.replace("-", "_")]
            assert (got is None and not vals) or math.isclose(got, sum(vals) / len(vals), rel_tol=1e-12)


def test_cause_totals(spark, sf001, marts):
    totals = defaultdict(float)
    for r in marts["dc"]:
        totals[r.reporting_category] += r.delays
    grand = sum(totals.values())
    got = {r.reporting_category: r for r in dashboard.cause_totals(spark, sf001).collect()}
    assert set(got) == set(totals)
    assert sum(r.is_biggest for r in got.values()) == 1
    top = max(got.values(), key=lambda r: r.delays)
    assert got[top.reporting_category].is_biggest or any(
        r.is_biggest and r.delays == top.delays for r in got.values())
    for cat, r in got.items():
        assert math.isclose(r.delays, totals[cat]) and r.grand_total == grand and r.n_categories == len(totals)
        assert r.short_name == cat.replace(" & Equipment", "")


def test_recovery_lists(spark, sf001, marts):
    pcts = sorted((r.recovery_pct for r in marts["rr"]), reverse=True)
    tb = dashboard.recovery_top_bottom(spark, sf001).collect()
    top = [r.recovery_pct for r in sorted((r for r in tb if r.list == "top"), key=lambda r: r.position)]
    bottom = [r.recovery_pct for r in sorted((r for r in tb if r.list == "bottom"), key=lambda r: r.position)]
    assert top == pcts[:5] and bottom == pcts[-5:]
    ex = dashboard.recovery_extremes(spark, sf001).collect()
    low = [r.recovery_pct for r in sorted((r for r in ex if r.side == "lowest"), key=lambda r: r.position)]
    high = [r.recovery_pct for r in sorted((r for r in ex if r.side == "highest"), key=lambda r: r.position)]
    assert low == sorted(pcts)[:8] and high == pcts[:8]


def test_station_otp_by_route(spark, sf001):
    layers = Layers(spark, sf001)
    stg = layers.stg_terminal_otp.collect()
    latest = max(r.period for r in stg if r.period is not None)
    otp = {r.line_name: r.otp_pct for r in stg if r.period == latest and r.day_type == 1}
    got = {r.gtfs_stop_id: r for r in dashboard.station_otp_by_route(spark, sf001).collect()}
    stations = layers.stg_stations.collect()
    assert set(got) == {s.gtfs_stop_id for s in stations}
    for s in stations:
        routes = list(dict.fromkeys(t for t in (s.daytime_routes or "").split(" ") if t))
        vals = [(otp[r], r) for r in routes if r in otp]
        g = got[s.gtfs_stop_id]
        assert g.n_routes == len(routes) and g.n_routes_reporting == len(vals)
        if vals:
            assert math.isclose(g.mean_route_otp_pct, sum(v for v, _ in vals) / len(vals), rel_tol=1e-12)
            assert (g.worst_route_otp_pct, g.worst_route) == min(vals)
        else:
            assert g.mean_route_otp_pct is None and g.worst_route is None


def test_delay_cause_trend(spark, sf001, marts):
    latest = max(r.period for r in marts["dc"])

    def months_back(d, k):
        idx = d.year * 12 + d.month - 1 - k
        return dt.date(idx // 12, idx % 12 + 1, 1)

    start, prior_start = months_back(latest, 11), months_back(latest, 23)
    want = defaultdict(lambda: [0.0, 0.0])
    for r in marts["dc"]:
        if start <= r.period <= latest:
            want[(r.line_name, r.reporting_category)][0] += r.delays
        elif prior_start <= r.period < start:
            want[(r.line_name, r.reporting_category)][1] += r.delays
    got = {(r.line_name, r.reporting_category): r for r in dashboard.delay_cause_trend_by_line(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (recent, prior) in want.items():
        assert got[k].recent_delays == recent and got[k].prior_delays == prior
        if prior:
            assert math.isclose(got[k].change_pct, (recent - prior) * 100 / prior, rel_tol=1e-12)
        else:
            assert got[k].change_pct is None

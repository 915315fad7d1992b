"""Reports against their reference SQL, plain searches and figures worked by hand."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.operators import known, prediction, shifts
from metroframe.operators.nearest import candidates, nearest
from metroframe.operators.totals import delay_totals
from metroframe.operators.trips import city_trends, monthly_feed
from metroframe.plans import reports
from metroframe.plans.layers import Layers
from metroframe.plans.reports_sql import REPORTS_SQL
from metroframe.sources.tables import TableStore
from tests.rows import assert_same_rows, duck

UTC = dt.timezone.utc
day = dt.date.fromisoformat


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS_SQL))
def test_report_matches_sql(spark, data_root, folder, name):
    df = getattr(reports, name)(spark, f"{data_root}/{folder}")
    res = duck(f"{data_root}/{folder}").execute(REPORTS_SQL[name])
    assert [d[0] for d in res.description] == df.columns
    assert_same_rows(df.collect(), res.fetchall())


def test_levels_add_up(spark):
    rows = [(2025, "A", "1", "x", 3.0), (2025, "A", "1", None, 4.0), (2026, None, "1", "x", 5.0), (None, "A", "2", "x", 6.0)]
    stg = spark.createDataFrame(rows, "period_year int, division string, line_name string, reporting_category string, delays double")
    got = delay_totals(stg).collect()
    for level, years in itertools.product(("system", "division", "line", "cause"), (True, False)):
        assert sum(r.delays for r in got if (r.level, r.all_years) == (level, years)) == 18.0
    assert {(r.period_year, r.delays) for r in got if r.level == "system" and not r.all_years} == {(2025, 7.0), (2026, 5.0), (None, 6.0)}
    assert {(r.division, r.delays) for r in got if r.level == "division" and r.all_years} == {("A", 13.0), (None, 5.0)}
    assert delay_totals(stg.limit(0)).count() == 0


def test_nearest_is_found_anywhere_on_the_globe(spark):
    rng = random.Random(3)
    spots = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.99), (10.0, -179.99), (40.7, -73.9), (40.7, -73.9)]
    places = spots + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(40.7 + rng.gauss(0, 0.05), -73.9 + rng.gauss(0, 0.05)) for _ in range(120)]
    rows = [(f"s{k:03}", *p) for k, p in enumerate(places)]
    points, targets = rows[::2], rows[1::3]

    def km(a, b):
        half = lambda x, y: math.sin((math.radians(y) - math.radians(x)) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half(a[1], b[1]) + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * half(a[2], b[2]))))

    schema = "id string, latitude double, longitude double"
    got = {r.id: (r.distance_km, r.nearest_id) for r in nearest(spark.createDataFrame(points, schema), spark.createDataFrame(targets, schema)).collect()}
    assert len(got) == len(points)
    for p in points:
        best = min((km(p, t), t[0]) for t in targets)
        assert got[p[0]][0] == pytest.approx(best[0], abs=1e-6)
        assert got[p[0]][1] == best[1] or km(p, next(t for t in targets if t[0] == got[p[0]][1])) == pytest.approx(best[0], abs=1e-6)
    assert nearest(spark.createDataFrame(points, schema), spark.createDataFrame([], schema)).count() == 0


def test_dense_places_need_few_comparisons(spark):
    """A thousand points and a thousand targets within some 300 m."""
    rng = random.Random(4)
    rows = [(f"s{k:04}", 40.7 + rng.uniform(0, 0.003), -73.9 + rng.uniform(0, 0.003)) for k in range(2000)]
    points, targets = (spark.createDataFrame(part, "id string, latitude double, longitude double") for part in (rows[::2], rows[1::2]))
    compared = candidates(points, targets)
    assert compared.select("id").distinct().count() == 1000
    assert compared.count() < 20_000


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(2)
    for n in (0, 5, 23, 24, 25, 40):
        x = rng.normal(80, 2, n) + (np.arange(n) >= n // 2) * rng.choice([0, 9])

        def cost(found):
            bounds = [0, *found, n]
            return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + 60 * len(found)

        allowed = [c for k in range(4) for c in itertools.combinations(range(n), k) if all(b - a >= 8 for a, b in zip((0, *c), (*c, n)))]
        got = shifts.cuts(x, 60, 8)
        if n >= 16:
            assert cost(got) == pytest.approx(min(map(cost, allowed)))
        else:
            assert got == []


def test_planted_shifts_are_found_and_single_bad_months_are_not(spark):
    rng = random.Random(1)
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(60)]
    rows = [("steady", m, 85 + rng.gauss(0, 1)) for m in months] + [("moved", m, (85 if k < 30 else 75) + rng.gauss(0, 1)) for k, m in enumerate(months)]
    rows += [("dip", m, 85 + rng.gauss(0, 1) - 15 * (k == 30)) for k, m in enumerate(months)] + [("short", m, 10.0 * (k % 2)) for k, m in enumerate(months[:23])]
    got = shifts.level_shifts(spark.createDataFrame(rows, "line_name string, period date, x double")).collect()
    assert [(r.line_name, r.shift_period) for r in got] == [("moved", months[30])]
    assert got[0].level_before == pytest.approx(85, abs=1) and got[0].level_after == pytest.approx(75, abs=1)


def test_later_loads_change_nothing_known(spark, data_root):
    """Rows loaded when a month begins or later leave what was known of it as it was."""
    layers = Layers(spark, f"{data_root}/sf0.001")
    tables = [layers.raw(t) for t in ("terminal_otp", "wait_assessment", "customer_journey", "mdbf")]
    month, start = day("2024-03-01"), dt.datetime(2024, 3, 1, tzinfo=UTC)
    columns = ["line_name", "known_month", "known_otp", "known_wait_assessment", "known_passengers", "known_fleet_mdbf"]
    before = [t.where((F.col(spec.LOADED_AT) < F.lit(start)) | (F.col("month") == F.lit(month))) for t in tables]
    rows = lambda found: sorted(map(tuple, known.panel_as_known(*found).where(F.col("period") == F.lit(month)).select(columns).collect()))
    assert rows(before) == rows(tables) != []


def test_predictions_do_not_look_ahead(spark, data_root):
    layers = Layers(spark, f"{data_root}/sf0.01")
    delays, reliability = layers.mart_delay_analysis.cache(), layers.mart_line_reliability.cache()
    months = sorted({r.period for r in prediction.predict(delays, reliability).select("period").collect()})
    month = months[5]
    later = F.col("period") >= F.lit(month)
    changed = delays.withColumn("total_delays", F.when(later, F.col("total_delays") * 3 + 50).otherwise(F.col("total_delays")))
    worse = reliability.withColumn("otp_pct", F.when(later, F.lit(1.0)).otherwise(F.col("otp_pct")))
    result = lambda d, r: {(x.line_name, x.period): x.predicted_delays for x in prediction.predict(d, r).where(F.col("period") <= F.lit(month)).collect()}
    was, now = result(delays, reliability), result(changed, worse)
    assert was.keys() == now.keys() and all(now[k] == pytest.approx(was[k], rel=1e-9) for k in was)


def test_predictions_beat_last_years_month_and_are_always_numbers(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        score = reports.delay_prediction_accuracy(spark, f"{data_root}/{folder}").first()
        assert score.n_rows and score.model_mae < 0.85 * score.naive_mae
    reliability = spark.createDataFrame([], "line_name string, period date, otp_pct double, wait_assessment_pct double")
    months = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    rows = [("1", months[0], 0.0), ("1", months[1], 0.0), ("1", months[2], 5.0), ("new", months[2], 7.0), ("1", None, 9.0)]
    got = prediction.predict(spark.createDataFrame(rows, "line_name string, period date, total_delays double"), reliability).collect()
    assert len(got) == 4 and all(math.isfinite(r.predicted_delays) and r.predicted_delays >= 0 for r in got)


def test_monthly_feed_from_trips_by_hand(spark, tmp_path):
    trips = [("1", day("2026-01-02"), True), ("1", day("2026-01-05"), False), ("1", day("2026-01-03"), True), ("1", day("2026-03-01"), False),
             (None, day("2026-01-01"), True), ("1", None, True), ("1", day("2026-01-01"), None)]
    df = spark.createDataFrame(trips, "line_name string, day date, on_time boolean")
    got = {(r.month, r.day_type): (r.num_sched_trips, r.num_on_time_trips, r.terminal_on_time_performance) for r in monthly_feed(df).collect()}
    assert got == {(day("2026-01-01"), 1): (2.0, 1.0, 0.5), (day("2026-01-01"), 2): (1.0, 1.0, 1.0), (day("2026-03-01"), 2): (1.0, 0.0, 0.0)}
    store = TableStore(spark, str(tmp_path))
    trends = city_trends(df, store, dt.datetime(2026, 4, 1, tzinfo=UTC)).orderBy("period").collect()
    assert [(r.weekday_otp_pct, r.weekend_otp_pct, r.overall_otp_pct, r.rolling_3mo_otp_pct) for r in trends] == [
        (50.0, 100.0, 75.0, 75.0), (None, 0.0, 0.0, 37.5)]
    assert store.read("terminal_otp").columns == [*spec.DATASETS["terminal_otp"].column_names, spec.LOADED_AT]

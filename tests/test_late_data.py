"""Late and out-of-order data: streamed records, revised records, mart refresh, gaps."""

import datetime as dt
import json

from pyspark.sql import functions as F

from metroframe.operators import anomalies, coverage, scorecards
from metroframe.operators.ranking import with_position
from metroframe.plans.refresh import refresh_delay_mart
from metroframe.sources.tables import TableStore
from metroframe.spec import DATASETS

UTC = dt.timezone.utc


def _otp(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(m), None, line, 1, None, None, v, dt.datetime(2026, 1, 1, tzinfo=UTC)) for m, line, v in rows],
        DATASETS["terminal_otp"].schema(with_loaded_at=True))


def test_positions_over_several_ranges(spark):
    rows = [(k % 7 if k % 11 else None, k) for k in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(8)
    got = with_position(df, "place", [F.col("a").asc_nulls_last(), F.col("b")]).collect()
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == want
    assert sorted(r.place for r in got) == list(range(1, 501))
    assert with_position(df.where("b < 0"), "place", [F.col("b")]).count() == 0


def test_refresh_reports_every_row_that_a_late_record_moves(spark, tmp_path):
    def delays(rows):
        return spark.createDataFrame(
            [{"month": dt.date(2026, m, 1), "line": line, "day_type": 1, "reporting_category": "x", "delays": float(n),
              "_loaded_at": dt.datetime(2026, loaded, 1, tzinfo=UTC)} for m, line, n, loaded in rows],
            DATASETS["trains_delayed"].schema(with_loaded_at=True))

    raw = delays([(1, "1", 10, 3), (2, "1", 20, 3), (1, "2", 5, 3), (2, "2", 5, 3), (1, "2", 50, 4), (3, "1", 7, 4)])
    marts = TableStore(spark, str(tmp_path))
    first = refresh_delay_mart(raw, marts, until=dt.datetime(2026, 3, 2, tzinfo=UTC))
    assert {r.change for r in first.collect()} == {"added"} and first.count() == 4
    moved = {(r.line_name, r.period.month): r.change for r in refresh_delay_mart(raw, marts).collect()}
    # Line 2's January changed: its own February follows, and line 1 loses its first rank in January.
    assert moved == {("2", 1): "changed", ("2", 2): "changed", ("1", 1): "changed", ("1", 3): "added"}
    assert refresh_delay_mart(raw, marts).count() == 0


def test_gaps_lie_between_reports(spark):
    day = dt.date.fromisoformat
    staged = spark.createDataFrame(
        [("1", day("2025-11-01")), ("1", day("2026-02-01")), ("1", day("2026-02-01")), ("1", day("2026-03-01")),
         ("1", day("2026-05-01")), ("2", day("2026-01-01")), (None, day("2026-01-01")), ("2", None)], "line_name string, period date")
    got = coverage.gaps([coverage.reported_months(staged, "feed", "line_name")]).orderBy("gap_start").collect()
    assert [tuple(r) for r in got] == [("feed", "1", day("2025-12-01"), day("2026-01-01"), 2),
                                       ("feed", "1", day("2026-04-01"), day("2026-04-01"), 1)]


def test_rider_time_lost_by_hand(spark):
    month = dt.date(2026, 1, 1)
    stg = spark.createDataFrame(
        [("1", month, 60.0, 1.0, 2.0), ("1", month, 120.0, 0.5, 0.0), ("2", month, 60.0, 1.0, 0.0), ("2", month, 9.0, None, 1.0),
         ("3", None, 0.0, 1.0, 1.0)],
        "line_name string, period date, num_passengers double, additional_platform_time double, additional_train_time double")
    got = {r.line_name: tuple(r)[2:] for r in scorecards.rider_time_lost(stg).collect()}
    assert got == {"1": (180.0, 4.0, 4 / 3, 0.8), "2": (60.0, 1.0, 1.0, 0.2), "3": (0.0, 0.0, None, None)}


def test_causes_of_a_bad_month_by_hand(spark):
    days = [dt.date(2026, m, 1) for m in (1, 2, 3)]
    scored = spark.createDataFrame([("1", days[2], -5.0, 20.0), ("1", days[1], 5.0, 20.0), ("1", days[0], -5.0, 2.0)],
                                   "line_name string, period date, z double, abs_dev double")
    delays = spark.createDataFrame(
        [("1", d, c, float(n)) for c, counts in {"a": (1, 3, 5), "b": (4, 4, 6), "c": (9, 8, 1)}.items() for d, n in zip(days, counts)],
        "line_name string, period date, reporting_category string, delays double")
    got = anomalies.causes(scored, delays).orderBy("cause_rank").collect()
    assert [tuple(r)[2:] for r in got] == [("a", 5.0, 3.0, 2.0, 1), ("b", 6.0, 4.0, 2.0, 2), ("c", 1.0, 8.0, -7.0, 3)]

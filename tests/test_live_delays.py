"""Live delay figures: any order of arrival, repeated reports, restarts and replays give the same result."""

import datetime as dt
import random

import pytest
from metroframe.sources.tables import versions
from metroframe.streaming import live_delays

SCHEMA = "trip long, reported timestamp, line_name string, delay_minutes double, reporter long"


def reports(seed=1):
    """Made-up reports: most trips several times, some with equal times, some in another hour or line."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 31, 22, tzinfo=dt.timezone.utc)
    rows = [(rng.randrange(60), start + dt.timedelta(minutes=10 * rng.randrange(24)), rng.choice("ABC"),
             rng.choice([0.1, 0.2, 5.0, 5.3, 17.7, -1.5]), rng.randrange(3)) for _ in range(300)]
    return rows + rows[:40] + [(None, start, "A", 1.0, 1), (1, None, "A", 1.0, 1), (2, start, "A", float("nan"), 9),
                               (3, start, "A", None, 9), (4, start, None, 1.0, 9)]


def plain(rows):
    best, found = {}, {}
    for trip, at, line, delay, reporter in rows:
        if None not in (trip, at, line, delay) and delay == delay:
            best[trip] = max(best.get(trip, (at, -99, -99, "")), (at, delay, reporter, line))
    for at, delay, _, line in best.values():
        found.setdefault((line, at.replace(minute=0, tzinfo=None)), []).append(delay)
    return {k: (len(v), sum(d > 5 for d in v), sum(d <= 5 for d in v) / len(v), sum(v) / len(v)) for k, v in found.items()}


def result(spark, root):
    return {(r.line_name, r.hour_start): tuple(r)[2:] for r in live_delays.figures(spark, root).collect()}


def test_changes_are_appended_and_merged(spark, tmp_path):
    """Each micro-batch stores its changes only; a replayed one finds them; merged folders keep each trip's latest report."""
    table, rows = versions(spark, str(tmp_path), live_delays.COUNTED), reports()
    total = {}
    for batch_id in range(5):
        batch = spark.createDataFrame(rows[batch_id::5], SCHEMA)
        found = [live_delays.changes(table, batch, batch_id, most_parts=3).collect() for _ in range(2)]
        assert sorted(found[0]) == sorted(found[1])
        assert len(found[0]) <= 2 * len({r[0] for r in rows[batch_id::5]})
        assert len(table.latest().parts) <= 3
        for r in found[0]:
            total[r[:5]] = total.get(r[:5], 0) + r.trips
    assert set(total.values()) <= {0, 1}
    counted = [key for key, trips in total.items() if trips]
    assert len(counted) == len({key[0] for key in counted}) == sum(v[0] for v in plain(rows).values())


def test_a_replayed_batch_counts_once(spark, tmp_path):
    table = versions(spark, str(tmp_path), live_delays.TABLE)
    change = spark.createDataFrame([("A", 0, 7.5, 1), ("A", 60_000_000, 1.0, 1)], "line_name string, at long, delay_minutes double, trips int")
    live_delays.add_changes(table, change, 0)
    live_delays.add_changes(table, change, 0)
    assert [v[:2] for v in result(spark, str(tmp_path)).values()] == [(2, 1)]
    taken_back = change.selectExpr("line_name", "at", "delay_minutes", "-trips as trips")
    live_delays.add_changes(table, taken_back, 1)
    assert result(spark, str(tmp_path)) == {}


def test_nothing_reported(spark, tmp_path):
    assert result(spark, str(tmp_path)) == {}

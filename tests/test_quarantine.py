"""Bad raw rows are set aside with their checks, and the marts are built from the others."""

import datetime as dt

import pytest

from metroframe import spec
from metroframe.plans.layers import MART_TABLES, Layers, rebuild_marts
from metroframe.sources.tables import TableStore
from tests.rows import assert_same_rows

LATER = dt.datetime(2026, 10, 1)
MAY = dt.date(2026, 5, 1)


def _otp(line, value, month=MAY, loaded=LATER):
    return (month, "A DIVISION", line, 1, 90.0, 100.0, value, loaded)


@pytest.fixture
def stores(spark, tmp_path):
    raw = TableStore(spark, str(tmp_path / "raw"))
    for name, ds in spec.DATASETS.items():
        rows = [_otp("A", 0.9), _otp("A", 0.9), _otp("C", 90.0), _otp("C", 90.0), _otp(None, float("nan")),
                _otp("a", 0.5), _otp("E", 0.5, loaded=dt.datetime(2026, 5, 1))] if name == "terminal_otp" else []
        raw.replace(spark.createDataFrame(rows, ds.schema(with_loaded_at=True)), name)
    return raw, TableStore(spark, str(tmp_path / "aside")), TableStore(spark, str(tmp_path / "marts"))


def test_rebuilt_marts_read_each_raw_feed_once(spark, stores):
    raw, _, marts = stores
    months = (dt.date(2019, 5, 1), dt.date(2024, 5, 1), MAY, MAY, None)
    rows = [(m, c, "Somewhere", "Q", n, 0.0, 40.0, -73.0, LATER) for m in months for c, n in (("7", 500.0), (None, 9.0))]
    # The latest months have no measurement, so they must not move the trailing window.
    rows += [(dt.date(2029, 1, 1), "7", "Somewhere", "Q", n, 0.0, 40.0, -73.0, LATER) for n in (None, float("nan"))]
    raw.replace(spark.createDataFrame(rows, spec.DATASETS["station_ridership"].schema(with_loaded_at=True)), "station_ridership")
    read = []

    class Noted(Layers):
        def raw(self, name):
            read.append(name)
            return super().raw(name)

    rebuild_marts(Noted(spark, raw.root), marts)
    assert sorted(read) == sorted(spec.DATASETS)
    for name in MART_TABLES:
        assert_same_rows(marts.read(name).collect(), Layers(spark, raw.root).get(name).collect())
    assert [r.recent_ridership for r in marts.read("mart_ridership_recovery").collect()] == [500.0]

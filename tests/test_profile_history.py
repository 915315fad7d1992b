"""Feed profiles and station history: kept between runs, and unchanged by a load that comes again."""

import datetime as dt

from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.plans import profile
from metroframe.sources.tables import read_raw

UTC = dt.timezone.utc


def test_profile_grows_with_each_load(spark, data_root, tmp_path):
    feed, root = "station_ridership", str(tmp_path)
    raw = read_raw(spark, f"{data_root}/sf0.01", feed)
    for before in (dt.date(2018, 1, 1), dt.date(2018, 1, 1), dt.date(2020, 6, 15), dt.date(2023, 1, 1), None, None):
        profile.add_loads(raw, root, feed, before)
    got = profile.stored_profiles(spark, root, (feed,)).first()
    value = X.nan_to_null("ridership")
    want = raw.agg(F.count("*"), F.count_if(value.isNull()), F.min(value), F.max(value), F.max(spec.LOADED_AT)).first()
    assert tuple(got)[1:6] == tuple(want)
    values = [r[0] for r in raw.select(value).where("ridership is not null and not isnan(ridership)").collect()]
    for p, q in ((50, got.metric_median), (95, got.metric_p95)):
        assert sum(v < q for v in values) <= (p + 1) / 100 * len(values)
        assert sum(v <= q for v in values) >= (p - 1) / 100 * len(values)
    keys = raw.select(*spec.DATASETS[feed].key).distinct().count()
    assert abs(got.distinct_keys - keys) < 0.05 * keys


def test_profile_of_a_feed_without_values(spark, tmp_path):
    empty = spark.createDataFrame([], spec.DATASETS["mdbf"].schema(with_loaded_at=True))
    profile.add_loads(empty, str(tmp_path), "mdbf")
    assert profile.stored_profiles(spark, str(tmp_path), ("mdbf",)).count() == 0
    row = {"car_class": "R1", "mdbf": float("nan"), "_loaded_at": dt.datetime(2026, 1, 1, tzinfo=UTC)}
    profile.add_loads(spark.createDataFrame([row], empty.schema), str(tmp_path), "mdbf")
    got = profile.stored_profiles(spark, str(tmp_path), ("mdbf",)).first()
    assert (got.row_count, got.metric_nulls, got.metric_min, got.metric_median, got.distinct_keys) == (1, 1, None, None, 1)


def stations(spark, rows):
    """Made-up deliveries: (stop, day of loading, station id, name, latitude)."""
    return spark.createDataFrame(
        [{"gtfs_stop_id": s, "_loaded_at": dt.datetime(2026, 1, d, tzinfo=UTC), "station_id": i, "stop_name": n, "gtfs_latitude": lat}
         for s, d, i, n, lat in rows], spec.DATASETS["stations"].schema(with_loaded_at=True))

"""Landing-folder sources: JSON pages and CSV files become landed records and conform."""

import datetime as dt

from metroframe import spec
from metroframe.plans.ingest import bootstrap_tables
from metroframe.sources.tables import TableStore


def test_bootstrap_creates_typed_empty_tables_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    assert sorted(bootstrap_tables(spark, store)) == sorted(spec.DATASETS)
    assert bootstrap_tables(spark, store) == []
    otp = store.read("terminal_otp")
    assert otp.count() == 0
    assert otp.schema == spec.DATASETS["terminal_otp"].schema(with_loaded_at=True)

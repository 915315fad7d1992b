"""Streaming ingest, quality monitor and incremental merge: restarts and repeats."""

import os

from pyspark.sql import functions as F
from metroframe.operators.staging import stage_terminal_otp
from metroframe.plans.ingest import keep_first_per_key
from metroframe.plans.merge import CurrentState
from metroframe.sources.tables import TableStore, read_raw, table_path


def _copy_raw(spark, sf_dir, root, name):
    store = TableStore(spark, root)
    spark.read.parquet(table_path(sf_dir, name)).write.parquet(store.path(name))
    return store


def test_incremental_merge_resumes_and_is_idempotent(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001, "terminal_otp")
    state = CurrentState(spark, str(tmp_path / "state"), "terminal_otp")
    assert state.merge_pending(raw, merges=3) >= 1
    once = state.staged().collect()
    assert state.merge_pending(raw, merges=3) == 0
    last = raw.agg(F.max("_loaded_at")).first()[0]
    state.merge(raw.where(F.col("_loaded_at") == F.lit(last)))
    again = state.staged().collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, again), key=repr)
    expected = stage_terminal_otp(raw)
    assert state.staged().exceptAll(expected).count() == 0
    assert expected.exceptAll(state.staged()).count() == 0

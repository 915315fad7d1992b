"""The daily run: ingest, gate, rebuild marts, test.

Order: ingest every landed feed into the raw store, and stop if one fails; evaluate the raw quality
checks; only if all pass, rebuild the six marts (each replaced by one write)
and run the declared model tests on the rebuilt outputs.  A failed gate
leaves the marts exactly as they were.  Rerunning after a stop is safe:
ingestion skips months already loaded and the marts are rebuilt from the raw
tables as a whole.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from metroframe.operators import quality as Q
from metroframe.plans.ingest import IngestReport, ingest_all
from metroframe.plans.layers import MART_TABLES, STAGING_TABLES, Layers, rebuild_marts
from metroframe.plans.quality import raw_check_results
from metroframe.sources.tables import TableStore


@dataclass
class DailyResult:
    ingest: IngestReport
    gate_passed: bool
    failed_checks: list[str]
    rebuilt: bool
    mart_rows: dict[str, int]
    failed_tests: list[str]

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(m, self.gate_passed, self.rebuilt, self.mart_rows.get(m, 0)) for m in MART_TABLES]
        return spark.createDataFrame(rows, "mart_name string, gate_passed boolean, rebuilt boolean, "
                                           "row_count bigint")


def daily_run(spark: SparkSession, landed: DataFrame, raw: TableStore, marts: TableStore,
              load_time: dt.datetime | None = None, max_rows: int | None = None) -> DailyResult:
    """One run; ``max_rows`` is the most rows a raw table may have to pass the gate (default: the suites' bound)."""
    report = ingest_all(spark, landed, raw, load_time)
    if not report.ok:
        return DailyResult(report, False, [], False, _mart_rows(marts), [])
    layers = Layers(spark, raw.root)
    checks = raw_check_results(layers, max_rows).select("check_id", "success").collect()
    failed = [r.check_id for r in checks if not r.success]
    gate = not failed
    failed_tests: list[str] = []
    if gate:
        rebuild_marts(layers, marts)
        # The model tests read each staged table several times: materialise each once.
        staged = {name: layers.get(name).persist(StorageLevel.MEMORY_AND_DISK) for name in STAGING_TABLES}
        try:
            outputs = dict(staged)
            outputs.update({name: marts.read(name) for name in MART_TABLES})
            tests = Q.model_test_results(outputs).where("not success").select("test_id").collect()
            failed_tests = [r.test_id for r in tests]
        finally:
            for df in staged.values():
                df.unpersist()
    return DailyResult(report, gate, failed, gate, _mart_rows(marts), failed_tests)


def _mart_rows(marts: TableStore) -> dict[str, int]:
    tables = {name: marts.read_or_none(name) for name in MART_TABLES}
    return {name: 0 if table is None else table.count() for name, table in tables.items()}

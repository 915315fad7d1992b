"""Quality jobs over a folder of raw feeds: the raw gate and the model tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.operators import coverage as C
from metroframe.operators import quality as Q
from metroframe.operators.audit import revisions
from metroframe.plans.layers import STAGED_AND_MARTS, Layers


def raw_check_results(layers: Layers, max_rows: int | None = None) -> DataFrame:
    """Every raw check of every suite, one scan per table; ``max_rows`` replaces the suites' upper row count."""
    parts = [Q.evaluate_suite(layers.raw(table), table, Q.suite(table, max_rows)) for table in Q.RAW_SUITES]
    return reduce(DataFrame.unionByName, parts)


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 raw checks on four raw tables: check_id, table_name, failed_rows, success."""
    return raw_check_results(Layers(spark, data_dir)).select("check_id", "table_name", "failed_rows", "success")


def enforce_gate(results: DataFrame) -> DataFrame:
    """Materialise the check results and raise if any check failed."""
    rows = results.select("check_id", "table_name", "failed_rows", "success").collect()
    failed = [r.check_id for r in rows if not r.success]
    if failed:
        raise Q.QualityGateError("raw quality checks failed: " + ", ".join(failed))
    return results


def raw_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: suite success, number of checks and failed check kinds."""
    return Q.suite_summary(raw_check_results(Layers(spark, data_dir)))


def _models(layers: Layers) -> dict[str, DataFrame]:
    return {name: layers.get(name) for name in STAGED_AND_MARTS}


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 53 declared tests on staged tables and marts with their failure counts.

    Every model is read by several tests, so each is materialised once first.
    """
    return Q.model_test_results(_models(Layers(spark, data_dir, share_staging=True).materialise()))


def test_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate key counts for the eleven uniqueness tests."""
    return Q.duplicate_keys(_models(Layers(spark, data_dir, share_staging=True)))


def test_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the accepted sets for the five accepted-value tests."""
    return Q.accepted_values(_models(Layers(spark, data_dir, share_staging=True)))


def test_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart line names with no parent in staging."""
    return Q.orphans(_models(Layers(spark, data_dir, share_staging=True)))


def test_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts for the 34 not-null tests."""
    return Q.not_null_counts(_models(Layers(spark, data_dir, share_staging=True)))


def otp_fraction_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged on-time fractions outside 0..1."""
    return Q.fraction_violations(Layers(spark, data_dir).stg_terminal_otp)


def gate_passed(results: DataFrame) -> bool:
    return bool(results.agg(F.bool_and("success")).first()[0])


def feed_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month-keyed raw table and month: repeated keys, surplus rows, changed keys."""
    layers = Layers(spark, data_dir)
    return reduce(DataFrame.unionByName, [revisions(layers.raw(t), t) for t in spec.MONTH_KEYED])


#: What a series of each month-keyed feed belongs to.
SERIES = {"terminal_otp": "line_name", "customer_journey": "line_name", "trains_delayed": "line_name",
          "wait_assessment": "line_name", "mdbf": "car_class", "station_ridership": "station_complex_id"}


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months that are missing inside a feed's series."""
    layers = Layers(spark, data_dir, grouped=True)  # only keys are read
    return C.gaps([C.reported_months(layers.get(f"stg_{feed}"), feed, entity) for feed, entity in SERIES.items()])

"""Data quality: declarative raw-table suites and model tests.

A raw suite is evaluated in one pass over its table: every check becomes a
``count_if`` inside a single aggregate, the one-row result is unpivoted into
one row per check.  Model tests (not-null, unique, accepted values,
relationships and the fraction test) run on staged tables and marts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X


@dataclass(frozen=True)
class Check:
    kind: str  # not_null | between | in_set | row_count | pair
    column: str | None = None
    args: Mapping = field(default_factory=dict)

    def check_id(self, table: str) -> str:
        """table.kind.column; a row-count check names no column."""
        return f"{table}.{self.kind}" + (f".{self.column}" if self.column else "")


# Raw-table suites: table -> checks in declared order.
RAW_SUITES: dict[str, tuple[Check, ...]] = {
    "terminal_otp": (
        Check("not_null", "line"),
        Check("not_null", "month"),
        Check("not_null", "terminal_on_time_performance"),
        Check("between", "terminal_on_time_performance", {"low": 0, "high": 1}),
        Check("in_set", "line", {"values": spec.LINE_CODES}),
        Check("row_count", None, {"low": 100, "high": 500_000}),
        Check("pair", "_loaded_at", {"other": "month"}),
    ),
    "station_ridership": (
        Check("not_null", "station_complex_id"),
        Check("not_null", "month"),
        Check("not_null", "ridership"),
        Check("between", "ridership", {"low": 0, "high": 10_000_000}),
        Check("row_count", None, {"low": 100, "high": 500_000}),
    ),
    "wait_assessment": (
        Check("not_null", "line"),
        Check("not_null", "wait_assessment"),
        Check("between", "wait_assessment", {"low": 0, "high": 1}),
        Check("in_set", "line", {"values": spec.LINE_CODES}),
    ),
    "customer_journey": (
        Check("not_null", "line"),
        Check("not_null", "customer_journey_time"),
        Check("between", "customer_journey_time", {"low": 0, "high": 1}),
    ),
}


def suite(table: str, max_rows: int | None = None) -> list[Check]:
    """The table's checks, with another upper bound for its row count if one is given."""
    return [Check(c.kind, c.column, {**c.args, "high": max_rows}) if c.kind == "row_count" and max_rows else c
            for c in RAW_SUITES[table]]


KINDS = ("not_null", "between", "in_set", "row_count", "pair")


def violates(check: Check, df: DataFrame) -> Column:
    """Whether a row of ``df`` violates ``check``, which must be of a kind that judges single rows."""
    a = check.args
    c = F.col(check.column)
    is_double = dict(df.dtypes).get(check.column) in ("double", "float")
    absent = X.missing(c) if is_double else c.isNull()
    if check.kind == "not_null":
        return absent
    if check.kind == "between":
        return ~absent & ~c.between(a["low"], a["high"])
    if check.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(a["values"]))
    # pair: column strictly later than the other column's midnight
    other = F.col(a["other"]).cast("timestamp")
    return other.isNull() | c.isNull() | ~(c.cast("timestamp") > other)


def failed_checks(df: DataFrame, table: str) -> Column:
    """The ids of all checks of the table's suite that a row violates; checks of the whole table don't apply."""
    ids = [F.when(violates(ch, df), F.lit(ch.check_id(table))) for ch in RAW_SUITES[table] if ch.kind != "row_count"]
    return F.array_compact(F.array(*ids))


def _violations(check: Check, df: DataFrame) -> Column:
    """Aggregate expression counting the rows that violate ``check``."""
    if check.kind not in KINDS:
        raise ValueError(f"unknown check kind {check.kind}")
    return F.count(F.lit(1)) if check.kind == "row_count" else F.count_if(violates(check, df))


def _passed(check: Check, failed: Column) -> Column:
    if check.kind == "row_count":
        return failed.between(check.args["low"], check.args["high"])
    return failed == 0


def evaluate_suite(df: DataFrame, table: str, checks: Sequence[Check] | None = None) -> DataFrame:
    """One row per check: check_id, table_name, failed_rows, success (one table scan)."""
    checks = list(checks if checks is not None else RAW_SUITES[table])
    counts = df.agg(*[_violations(ch, df).alias(f"c{i}") for i, ch in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(ch.check_id(table)).alias("check_id"),
                 F.lit(ch.kind).alias("kind"), F.col(f"c{i}").cast("bigint").alias("failed_rows"),
                 _passed(ch, F.col(f"c{i}")).alias("success"))
        for i, ch in enumerate(checks)])
    return (counts.select(F.explode(rows).alias("r"))
            .select("r.ordinal", "r.check_id", F.lit(table).alias("table_name"), "r.kind",
                    "r.failed_rows", "r.success"))


def suite_summary(results: DataFrame) -> DataFrame:
    """Per table: overall success, number of checks, failed check kinds in declared order."""
    failed = F.filter(F.array_sort(F.collect_list(F.struct("ordinal", "kind", "success"))),
                      lambda s: ~s["success"])
    return (results.groupBy("table_name")
            .agg(F.bool_and("success").alias("success"),
                 F.count(F.lit(1)).cast("int").alias("n_checks"),
                 F.transform(failed, lambda s: s["kind"]).alias("failed_checks")))


class QualityGateError(RuntimeError):
    """Raised when a raw quality check fails; downstream builds must not run."""


# Model tests -------------------------------------------------------------

NOT_NULL_TESTS: tuple[tuple[str, str], ...] = (
    ("stg_terminal_otp", "line_name"), ("stg_terminal_otp", "period"), ("stg_terminal_otp", "otp_fraction"),
    ("stg_customer_journey", "line_name"), ("stg_customer_journey", "period"),
    ("stg_customer_journey", "cjt_fraction"),
    ("stg_trains_delayed", "line_name"), ("stg_trains_delayed", "period"), ("stg_trains_delayed", "delays"),
    ("stg_wait_assessment", "line_name"), ("stg_wait_assessment", "wait_assessment_fraction"),
    ("stg_mdbf", "car_class"), ("stg_mdbf", "mdbf"),
    ("stg_stations", "gtfs_stop_id"), ("stg_stations", "latitude"), ("stg_stations", "longitude"),
    ("stg_station_ridership", "station_complex_id"), ("stg_station_ridership", "ridership"),
    ("mart_delay_analysis", "line_name"), ("mart_delay_analysis", "period"),
    ("mart_delay_analysis", "total_delays"),
    ("mart_station_performance", "gtfs_stop_id"), ("mart_station_performance", "latitude"),
    ("mart_station_performance", "longitude"),
    ("mart_time_trends", "line_name"), ("mart_time_trends", "period"),
    ("mart_line_reliability", "line_name"), ("mart_line_reliability", "period"),
    ("mart_line_reliability", "line_health_score"),
    ("mart_delay_causes", "line_name"), ("mart_delay_causes", "reporting_category"),
    ("mart_delay_causes", "delays"),
    ("mart_ridership_recovery", "station_complex_id"), ("mart_ridership_recovery", "recovery_pct"),
)

UNIQUE_TESTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stg_terminal_otp", ("line_name", "period", "day_type")),
    ("stg_customer_journey", ("line_name", "period", "time_period")),
    ("stg_mdbf", ("car_class", "period")),
    ("stg_stations", ("gtfs_stop_id",)),
    ("stg_station_ridership", ("station_complex_id", "period")),
    ("mart_delay_analysis", ("line_name", "period")),
    ("mart_time_trends", ("line_name", "period")),
    ("mart_line_reliability", ("line_name", "period")),
    ("mart_delay_causes", ("line_name", "period", "reporting_category")),
    ("mart_station_performance", ("gtfs_stop_id",)),
    ("mart_ridership_recovery", ("station_complex_id",)),
)

ACCEPTED_VALUES_TESTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_terminal_otp", "line_name", spec.LINE_CODES),
    ("mart_station_performance", "reliability_tier", spec.STATION_TIERS),
    ("mart_line_reliability", "reliability_tier", spec.RELIABILITY_TIERS),
    ("mart_delay_causes", "reporting_category", spec.DELAY_CATEGORIES),
    ("mart_ridership_recovery", "recovery_tier", spec.RECOVERY_TIERS),
)

RELATIONSHIP_TESTS: tuple[tuple[str, str, str, str], ...] = (
    ("mart_delay_analysis", "line_name", "stg_trains_delayed", "line_name"),
    ("mart_line_reliability", "line_name", "stg_terminal_otp", "line_name"),
)


def not_null_counts(models: Mapping[str, DataFrame],
                    tests: Sequence[tuple[str, str]] = NOT_NULL_TESTS) -> DataFrame:
    """One row per not-null test with its null count; one aggregate per model."""
    out = None
    by_model: dict[str, list[str]] = {}
    for model, column in tests:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        df = models[model]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = F.array(*[F.struct(F.lit(f"{model}.{c}").alias("test_id"),
                                  F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                  F.col(c).cast("bigint").alias("failed_rows")) for c in columns])
        part = counts.select(F.explode(rows).alias("r")).select("r.*")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("success", F.col("failed_rows") == 0)


def duplicate_keys(models: Mapping[str, DataFrame],
                   tests: Sequence[tuple[str, tuple[str, ...]]] = UNIQUE_TESTS) -> DataFrame:
    """Per uniqueness test: distinct non-null key texts occurring more than once."""
    out = None
    for model, parts in tests:
        key = X.key_text(*parts)
        dup = (models[model].select(key.alias("k")).where(F.col("k").isNotNull())
               .groupBy("k").count().where(F.col("count") > 1)
               .agg(F.count(F.lit(1)).alias("duplicate_keys"))
               .select(F.lit(model).alias("model"), F.lit("|".join(parts)).alias("key_expr"),
                       "duplicate_keys"))
        out = dup if out is None else out.unionByName(dup)
    return out.withColumn("success", F.col("duplicate_keys") == 0)


def accepted_values(models: Mapping[str, DataFrame],
                    tests: Sequence[tuple[str, str, tuple[str, ...]]] = ACCEPTED_VALUES_TESTS) -> DataFrame:
    out = None
    for model, column, values in tests:
        c = F.col(column)
        part = (models[model].agg(F.count_if(c.isNotNull() & ~c.isin(list(values))).alias("failed_rows"))
                .select(F.lit(f"{model}.{column}").alias("test_id"), "failed_rows"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("success", F.col("failed_rows") == 0)


def orphans(models: Mapping[str, DataFrame],
            tests: Sequence[tuple[str, str, str, str]] = RELATIONSHIP_TESTS) -> DataFrame:
    """Child rows whose value has no parent (anti join; null children pass)."""
    out = None
    for child, ccol, parent, pcol in tests:
        parents = models[parent].select(F.col(pcol).alias("_parent")).where(F.col("_parent").isNotNull())
        part = (models[child].where(F.col(ccol).isNotNull())
                .join(parents, F.col(ccol) == F.col("_parent"), "left_anti")
                .select(F.lit(f"{child}.{ccol}").alias("test_id"), F.col(ccol).alias("line_name"), "period"))
        out = part if out is None else out.unionByName(part)
    return out


def fraction_violations(stg_otp: DataFrame) -> DataFrame:
    """Staged on-time fractions outside 0..1."""
    f = F.col("otp_fraction")
    return stg_otp.where((f < 0) | (f > 1)).select("line_name", "period", "otp_fraction")


def model_test_results(models: Mapping[str, DataFrame]) -> DataFrame:
    """All 53 declared tests: test_type, test_id, failures, success."""
    nn = not_null_counts(models).select(F.lit("not_null").alias("test_type"), "test_id",
                                        F.col("failed_rows").alias("failures"))
    uq = duplicate_keys(models).select(F.lit("unique").alias("test_type"),
                                       F.concat_ws(".", "model", "key_expr").alias("test_id"),
                                       F.col("duplicate_keys").alias("failures"))
    av = accepted_values(models).select(F.lit("accepted_values").alias("test_type"), "test_id",
                                        F.col("failed_rows").alias("failures"))
    orph = orphans(models)
    rel_ids = [f"{c}.{cc}" for c, cc, _, _ in RELATIONSHIP_TESTS]
    rel_counts = orph.groupBy("test_id").agg(F.count(F.lit(1)).alias("n"))
    spark = orph.sparkSession
    rel = (spark.createDataFrame([(t,) for t in rel_ids], "test_id string")
           .join(rel_counts, "test_id", "left")
           .select(F.lit("relationships").alias("test_type"), "test_id",
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("failures")))
    frac = (fraction_violations(models["stg_terminal_otp"])
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit("singular").alias("test_type"),
                    F.lit("assert_valid_otp_fraction").alias("test_id"), "failures"))
    return (nn.unionByName(uq).unionByName(av).unionByName(rel).unionByName(frac)
            .withColumn("success", F.col("failures") == 0))

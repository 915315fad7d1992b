"""Reference SQL for the quality queries (DuckDB dialect, raw feeds registered as views)."""

from __future__ import annotations

from metroframe import spec
from metroframe.operators import models_sql as MS
from metroframe.operators.quality import ACCEPTED_VALUES_TESTS, NOT_NULL_TESTS, RAW_SUITES, UNIQUE_TESTS


def _absent(col: str, is_double: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if is_double else f"{col} IS NULL"


def _check_sql(table: str, check) -> str:
    ds = spec.DATASETS[table]
    double = check.column in ds.column_names and ds.type_of(check.column) == "double"
    cid = check.check_id(table)
    if check.kind == "row_count":
        lo, hi = check.args["low"], check.args["high"]
        return (f"SELECT '{cid}' AS check_id, '{table}' AS table_name, count(*) AS failed_rows, "
                f"count(*) BETWEEN {lo} AND {hi} AS success FROM {table}")
    c = check.column
    if check.kind == "not_null":
        bad = _absent(c, double)
    elif check.kind == "between":
        bad = f"NOT {_absent(c, double)} AND NOT ({c} BETWEEN {check.args['low']} AND {check.args['high']})"
    elif check.kind == "in_set":
        values = ", ".join("'" + v + "'" for v in check.args["values"])
        bad = f"{c} IS NOT NULL AND {c} NOT IN ({values})"
    else:
        other = check.args["other"]
        bad = f"{other} IS NULL OR {c} IS NULL OR NOT (CAST({c} AS TIMESTAMP) > CAST({other} AS TIMESTAMP))"
    return (f"SELECT '{cid}' AS check_id, '{table}' AS table_name, count(*) FILTER (WHERE {bad}) AS failed_rows, "
            f"count(*) FILTER (WHERE {bad}) = 0 AS success FROM {table}")


RAW_QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    _check_sql(t, ch) for t, checks in RAW_SUITES.items() for ch in checks)

FEED_REVISION_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, month, count(*) AS keys_repeated, sum(n - 1) AS rows_extra,
       count(*) FILTER (WHERE (nv > 0 AND nv < n) OR (nv > 0 AND lo IS DISTINCT FROM hi)) AS keys_changed
FROM (SELECT {', '.join(spec.DATASETS[t].key)}, count(*) AS n, count({spec.DATASETS[t].metric}) AS nv,
             min({spec.DATASETS[t].metric}) AS lo, max({spec.DATASETS[t].metric}) AS hi
      FROM {t} GROUP BY ALL)
WHERE n >= 2 GROUP BY month""" for t in spec.MONTH_KEYED)

HIGH_WATER_MARKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(month) AS max_month FROM {t}" for t in spec.MONTH_KEYED)

_MODEL_SQL = dict(MS.MODEL_SQL)

TEST_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS test_id, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"({', '.join(chr(39) + v + chr(39) for v in vals)})) AS failed_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"({', '.join(chr(39) + v + chr(39) for v in vals)})) = 0 AS success FROM ({_MODEL_SQL[m]})"
    for m, c, vals in ACCEPTED_VALUES_TESTS)


def _key_sql(parts) -> str:
    cols = [f"CAST({p} AS VARCHAR)" for p in parts]
    nulls = " OR ".join(f"{p} IS NULL" for p in parts)
    return f"CASE WHEN {nulls} THEN NULL ELSE concat_ws('|', {', '.join(cols)}) END"


TEST_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{'|'.join(parts)}' AS key_expr, count(*) AS duplicate_keys, count(*) = 0 AS success "
    f"FROM (SELECT k FROM (SELECT {_key_sql(parts)} AS k FROM ({_MODEL_SQL[m]})) WHERE k IS NOT NULL "
    f"GROUP BY k HAVING count(*) > 1)"
    for m, parts in UNIQUE_TESTS)

QUALITY_SQL = {
    "raw_quality_gate": RAW_QUALITY_GATE_SQL,
    "feed_revision_audit": FEED_REVISION_AUDIT_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "test_accepted_values": TEST_ACCEPTED_VALUES_SQL,
    "test_unique_keys": TEST_UNIQUE_KEYS_SQL,
}

RAW_SUITE_SUMMARY_SQL = f"""
WITH c AS ({"\nUNION ALL\n".join(
    f"SELECT {i} AS ordinal, '{ch.kind}' AS kind, * FROM ({_check_sql(t, ch)})"
    for t, checks in RAW_SUITES.items() for i, ch in enumerate(checks))})
SELECT table_name, bool_and(success) AS success, CAST(count(*) AS INTEGER) AS n_checks,
       coalesce(list(kind ORDER BY ordinal) FILTER (WHERE NOT success), []) AS failed_checks
FROM c GROUP BY table_name
"""

TEST_RELATIONSHIPS_SQL = f"""
WITH da AS ({MS.MART_DELAY_ANALYSIS_SQL}), td AS ({MS.STG_TRAINS_DELAYED_SQL}),
lr AS ({MS.MART_LINE_RELIABILITY_SQL}), otp AS ({MS.STG_TERMINAL_OTP_SQL})
SELECT 'mart_delay_analysis.line_name' AS test_id, line_name, period FROM da
WHERE line_name IS NOT NULL AND line_name NOT IN (SELECT line_name FROM td WHERE line_name IS NOT NULL)
UNION ALL
SELECT 'mart_line_reliability.line_name', line_name, period FROM lr
WHERE line_name IS NOT NULL AND line_name NOT IN (SELECT line_name FROM otp WHERE line_name IS NOT NULL)
"""

TEST_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS test_id, '{m}' AS model, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS failed_rows, count(*) FILTER (WHERE {c} IS NULL) = 0 AS success "
    f"FROM ({_MODEL_SQL[m]})"
    for m, c in NOT_NULL_TESTS)

QUALITY_SQL.update({
    "raw_suite_summary": RAW_SUITE_SUMMARY_SQL,
    "test_relationships": TEST_RELATIONSHIPS_SQL,
    "test_not_null": TEST_NOT_NULL_SQL,
})

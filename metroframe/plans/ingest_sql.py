"""Reference SQL for conforming landed records and the read-only ingestion queries.

DuckDB dialect over the tables registered as views.  The payload becomes a
map with normalised keys for CSV records; each declared column is parsed with
the same lenient rules as the DataFrame code.
"""

from __future__ import annotations

from metroframe import spec

_KEY = "regexp_replace(lower(trim(k)), ' ', '_', 'g')"


def _fields(normalise: bool) -> str:
    key = _KEY if normalise else "k"
    return (f"map_from_entries(list_transform(json_keys(payload), lambda k: struct_pack("
            f"k := {key}, v := json_extract_string(payload, '$.\"' || k || '\"'))))")


def _double(v: str) -> str:
    d = f"TRY_CAST(trim({v}) AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) THEN {d} END"


def _parse(column: str, type_name: str) -> str:
    v = f"m['{column}']"
    if type_name == "double":
        return f"{_double(v)} AS {column}"
    if type_name == "bigint":
        d = _double(v)
        return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END AS {column}"
    if type_name == "date":
        return (f"CASE WHEN regexp_full_match(trim({v}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?') "
                f"THEN TRY_CAST(substr(trim({v}), 1, 10) AS DATE) END AS {column}")
    return f"{v} AS {column}"


def conformed_sql(feed: str, keep: str = "record_id") -> str:
    ds = spec.DATASETS[feed]
    cols = ", ".join(_parse(c, t) for c, t in ds.columns)
    return (f"SELECT {keep}, {cols} FROM (SELECT *, CASE WHEN lower(source_format) = 'csv' "
            f"THEN {_fields(True)} ELSE {_fields(False)} END AS m FROM landed_rows WHERE feed = '{feed}')")


def _first_per_key(feed: str) -> str:
    ds = spec.DATASETS[feed]
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(ds.key)} "
            f"ORDER BY file_name, row_no) AS rn FROM ({conformed_sql(feed, 'record_id, file_name, row_no')})) "
            f"WHERE rn = 1")


def _fetched(feed: str) -> str:
    ds = spec.DATASETS[feed]
    base = conformed_sql(feed, "record_id, file_name, row_no")
    if ds.is_dimension:
        return base
    return (f"SELECT * FROM ({base}) WHERE (SELECT max(month) FROM {feed}) IS NULL "
            f"OR month > (SELECT max(month) FROM {feed})")


CONFORM_LANDED_RECORDS_SQL = conformed_sql("station_ridership")

KEEP_FIRST_PER_KEY_SQL = (f"SELECT record_id, {', '.join(spec.DATASETS['terminal_otp'].column_names)} "
                          f"FROM ({_first_per_key('terminal_otp')})")

INCREMENTAL_WINDOW_SQL = f"SELECT record_id, month FROM ({_fetched('terminal_otp')})"

_FEEDS = ("customer_journey", "station_ridership", "stations", "terminal_otp", "trains_delayed",
          "wait_assessment")

INGEST_BATCH_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, count(*) AS rows_fetched, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(spec.DATASETS[f].key)} FROM ({_fetched(f)}))) AS rows_ready, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(spec.DATASETS[f].key)} FROM ({_fetched(f)}))) "
    f"AS rows_skipped, CAST(0 AS BIGINT) AS rows_loaded FROM ({_fetched(f)})"
    for f in _FEEDS)

INGEST_SQL = {
    "conform_landed_records": CONFORM_LANDED_RECORDS_SQL,
    "keep_first_per_key": KEEP_FIRST_PER_KEY_SQL,
    "incremental_window": INCREMENTAL_WINDOW_SQL,
    "ingest_batch_stats": INGEST_BATCH_STATS_SQL,
}

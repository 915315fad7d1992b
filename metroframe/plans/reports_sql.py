"""Reference SQL for the reports, in DuckDB's dialect over the raw feeds registered as views.

Each statement follows the report's definition literally, with searches and comparisons of all
pairs where the DataFrame code has a faster way.
"""

from __future__ import annotations

DELAY_TOTALS_SQL = """
WITH kept AS (
  SELECT *, CASE WHEN delays IS NULL OR isnan(delays) THEN NULL ELSE delays END AS d FROM trains_delayed WHERE line IS NOT NULL
), cells AS (
  SELECT year(month) AS period_year, division, line AS line_name, reporting_category, coalesce(d, 0) AS delays FROM kept
  QUALIFY row_number() OVER (PARTITION BY line, month, day_type, reporting_category
                             ORDER BY _loaded_at DESC, d DESC NULLS LAST, division DESC NULLS LAST) = 1
), years AS (SELECT *, false AS all_years FROM cells UNION ALL BY NAME SELECT * REPLACE (NULL AS period_year), true AS all_years FROM cells)
SELECT 'system' AS level, all_years, period_year, NULL AS division, NULL AS line_name, NULL AS reporting_category, sum(delays) AS delays
FROM years GROUP BY all_years, period_year
UNION ALL SELECT 'division', all_years, period_year, division, NULL, NULL, sum(delays) FROM years GROUP BY all_years, period_year, division
UNION ALL SELECT 'line', all_years, period_year, division, line_name, NULL, sum(delays)
FROM years GROUP BY all_years, period_year, division, line_name
UNION ALL SELECT 'cause', all_years, period_year, division, line_name, reporting_category, sum(delays)
FROM years GROUP BY all_years, period_year, division, line_name, reporting_category
"""

NEAREST_ACCESSIBLE_SQL = """
WITH latest AS (
  SELECT * FROM stations WHERE gtfs_stop_id IS NOT NULL AND gtfs_latitude IS NOT NULL AND gtfs_longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gtfs_stop_id ORDER BY _loaded_at DESC, station_id DESC NULLS LAST) = 1
), s AS (
  SELECT gtfs_stop_id, stop_name, gtfs_latitude AS lat, gtfs_longitude AS lon, coalesce(ada = '1', false) AS ok
  FROM latest WHERE NOT isnan(gtfs_latitude) AND NOT isnan(gtfs_longitude)
), pairs AS (
  SELECT a.gtfs_stop_id, b.gtfs_stop_id AS near, 2 * 6371 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) AS km
  FROM s a JOIN s b ON b.ok WHERE NOT a.ok
), best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY gtfs_stop_id ORDER BY km, near) = 1)
SELECT s.gtfs_stop_id, stop_name, CASE WHEN ok THEN s.gtfs_stop_id ELSE near END AS nearest_stop_id,
       CASE WHEN ok THEN 0.0 ELSE km END AS distance_km
FROM s LEFT JOIN best USING (gtfs_stop_id)
"""

PANEL_AS_KNOWN_SQL = """
WITH o AS (
  SELECT line, month, division, _loaded_at, terminal_on_time_performance AS v FROM terminal_otp
  WHERE line IS NOT NULL AND month IS NOT NULL AND day_type = 1 AND v IS NOT NULL AND NOT isnan(v)
), w AS (
  SELECT line, month, period AS part, _loaded_at, wait_assessment AS v FROM wait_assessment
  WHERE line IS NOT NULL AND month IS NOT NULL AND day_type = 1 AND v IS NOT NULL AND NOT isnan(v)
), j AS (
  SELECT line, month, period AS part, _loaded_at, num_passengers AS v FROM customer_journey
  WHERE line IS NOT NULL AND month IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
), f AS (
  SELECT car_class AS part, month, CASE WHEN division = 'A' THEN 'A DIVISION' ELSE 'B DIVISION' END AS fleet, _loaded_at, mdbf AS v
  FROM mdbf WHERE month IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
), panel AS (
  SELECT line, month AS period, v AS actual_otp FROM o
  QUALIFY row_number() OVER (PARTITION BY line, month ORDER BY _loaded_at DESC, v DESC) = 1
), otp AS (
  SELECT p.line, p.period, o.month AS known_month, o.v AS known_otp, o.division
  FROM panel p JOIN o ON o.line = p.line AND o.month < p.period AND o._loaded_at < CAST(p.period AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY p.line, p.period ORDER BY o.month DESC, o._loaded_at DESC, o.v DESC, o.division DESC NULLS LAST) = 1
), loads AS (
  SELECT 'w' AS feed, p.line, p.period, month, part, _loaded_at, v FROM panel p JOIN w ON w.line = p.line
  UNION ALL SELECT 'j', p.line, p.period, month, part, _loaded_at, v FROM panel p JOIN j ON j.line = p.line
  UNION ALL SELECT 'f', p.line, p.period, month, part, _loaded_at, v FROM otp p JOIN f ON f.fleet = p.division
), seen AS (
  SELECT * FROM loads WHERE month < period AND _loaded_at < CAST(period AS TIMESTAMP)
  QUALIFY month = max(month) OVER (PARTITION BY feed, line, period)
), current AS (
  SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY feed, line, period, part ORDER BY _loaded_at DESC, v DESC) = 1
), figures AS (
  SELECT line, period, avg(v) FILTER (feed = 'w') AS wait, sum(v) FILTER (feed = 'j') AS riders, avg(v) FILTER (feed = 'f') AS fleet
  FROM current GROUP BY line, period
)
SELECT line AS line_name, period, actual_otp, known_month, known_otp, wait AS known_wait_assessment, riders AS known_passengers,
       fleet AS known_fleet_mdbf
FROM panel LEFT JOIN otp USING (line, period) LEFT JOIN figures USING (line, period)
"""


def _reported(feed: str, condition: str) -> str:
    return f"SELECT DISTINCT '{feed}' AS feed, line, month FROM {feed} WHERE line IS NOT NULL AND month IS NOT NULL AND {condition}"


def _present(metric: str) -> str:
    return f"{metric} IS NOT NULL AND NOT isnan({metric})"


JOINT_OUTAGES_SQL = f"""
WITH reported AS (
  {_reported('terminal_otp', _present('terminal_on_time_performance'))}
  UNION ALL {_reported('customer_journey', _present('customer_journey_time'))}
  UNION ALL {_reported('trains_delayed', 'true')}
  UNION ALL {_reported('wait_assessment', _present('wait_assessment'))}
), spans AS (SELECT feed, line, min(month) AS first, max(month) AS last FROM reported GROUP BY feed, line),
missing AS (
  SELECT feed, line, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
  EXCEPT SELECT feed, line, month FROM reported
), months AS (
  SELECT line, month, string_agg(feed, ',' ORDER BY feed) AS feeds FROM missing GROUP BY line, month HAVING count(*) >= 2
), marked AS (
  SELECT *, lag(feeds) OVER w IS NOT DISTINCT FROM feeds AND lag(month) OVER w = month - INTERVAL 1 MONTH AS goes_on
  FROM months WINDOW w AS (PARTITION BY line ORDER BY month)
), runs AS (SELECT *, count(*) FILTER (NOT coalesce(goes_on, false)) OVER (PARTITION BY line ORDER BY month) AS run FROM marked)
SELECT line AS line_name, min(month) AS outage_start, max(month) AS outage_end, count(*) AS months, feeds AS missing_feeds
FROM runs GROUP BY line, run, feeds
"""

REPORTS_SQL = {
    "delay_totals_by_level": DELAY_TOTALS_SQL,
    "nearest_accessible_station": NEAREST_ACCESSIBLE_SQL,
    "panel_as_known": PANEL_AS_KNOWN_SQL,
    "joint_feed_outages": JOINT_OUTAGES_SQL,
}

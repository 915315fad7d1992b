"""Reference SQL for the recovery, dashboard, scorecard and anomaly queries.

Written for DuckDB over the raw feeds registered as views; each query builds
on the model SQL so it restates the whole chain independently of the
DataFrame code.  Where a query's definition leaves ties open, the statement
fixes the tiebreak the DataFrame code uses.
"""

from __future__ import annotations

from metroframe.operators.models_sql import (
    MART_DELAY_ANALYSIS_SQL,
    MART_DELAY_CAUSES_SQL,
    MART_LINE_RELIABILITY_SQL,
    MART_RIDERSHIP_RECOVERY_SQL,
    MART_STATION_PERFORMANCE_SQL,
    MART_TIME_TRENDS_SQL,
    STG_STATIONS_SQL,
    STG_TERMINAL_OTP_SQL,
)


def _rnd(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


_RR = f"WITH rr AS ({MART_RIDERSHIP_RECOVERY_SQL})"
_LR = f"WITH lr AS ({MART_LINE_RELIABILITY_SQL})"
_TT = f"WITH tt AS ({MART_TIME_TRENDS_SQL})"
_DC = f"WITH dc AS ({MART_DELAY_CAUSES_SQL})"
_SP = f"WITH sp AS ({MART_STATION_PERFORMANCE_SQL})"

RECOVERY_SYSTEM_SQL = f"""{_RR}
SELECT count(*) AS n_complexes,
       {_rnd('sum(recent_ridership) * 100 / nullif(sum(baseline_2019), 0)', 1)} AS system_recovery_pct
FROM rr
"""

RECOVERY_BY_BOROUGH_SQL = f"""{_RR},
b AS (SELECT borough, count(*) AS n_complexes,
             sum(recent_ridership) * 100 / nullif(sum(baseline_2019), 0) AS ratio
      FROM rr WHERE borough IS NOT NULL GROUP BY borough)
SELECT borough, n_complexes, {_rnd('ratio', 1)} AS recovery_pct,
       CAST(row_number() OVER (ORDER BY ratio DESC NULLS LAST, borough) AS INTEGER) AS borough_rank
FROM b
"""

RECOVERY_TIER_COUNTS_SQL = f"""{_RR}
SELECT recovery_tier, count(*) AS complexes FROM rr GROUP BY recovery_tier
"""

RECOVERY_KPIS_SQL = f"""{_RR}
SELECT sum(recent_ridership) * 100 / nullif(sum(baseline_2019), 0) AS system_recovery_pct,
       count(*) FILTER (WHERE recovery_tier = 'depressed') AS n_depressed,
       count(*) FILTER (WHERE recovery_tier = 'fully_recovered') AS n_fully_recovered,
       count(*) AS n_complexes
FROM rr
"""

RECOVERY_MAP_POINTS_SQL = f"""{_RR}
SELECT station_complex_id, station_complex, latitude, longitude, recovery_pct,
       least(greatest(recovery_pct, 40.0), 120.0) AS color_value
FROM rr WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND recovery_pct IS NOT NULL
"""

DASHBOARD_LINE_OPTIONS_SQL = f"""{_LR}
SELECT CAST(row_number() OVER (ORDER BY line_name) AS INTEGER) AS position, line_name,
       (SELECT min(period) FROM lr) AS min_period, (SELECT max(period) FROM lr) AS max_period
FROM (SELECT DISTINCT line_name FROM lr WHERE line_name IS NOT NULL)
"""

RELIABILITY_FILTERED_SQL = f"""{_LR}
SELECT * FROM lr
"""

STATION_TIER_COUNTS_SQL = f"""{_SP}, lr AS ({MART_LINE_RELIABILITY_SQL})
SELECT count(*) AS stations_shown,
       count(*) FILTER (WHERE reliability_tier = 'reliable') AS n_reliable,
       count(*) FILTER (WHERE reliability_tier = 'at_risk') AS n_at_risk,
       count(*) FILTER (WHERE reliability_tier = 'poor') AS n_poor,
       count(*) FILTER (WHERE reliability_tier = 'unknown') AS n_unknown
FROM sp WHERE primary_route IN (SELECT line_name FROM lr WHERE line_name IS NOT NULL)
"""

STATION_MARKER_SIZE_SQL = f"""{_SP}
SELECT gtfs_stop_id, avg_monthly_ridership,
       CASE WHEN avg_monthly_ridership IS NULL OR avg_monthly_ridership <= 0 THEN 3.0
            ELSE least(greatest(sqrt(avg_monthly_ridership) / 40.0, 4.0), 20.0) END AS marker_size
FROM sp
"""

CJT_PEAK_OFFPEAK_BY_LINE_SQL = f"""{_TT}
SELECT line_name, avg(peak_cjt_pct) AS peak_cjt_pct, avg(offpeak_cjt_pct) AS offpeak_cjt_pct
FROM tt GROUP BY line_name
"""

OTP_YEAR_OVER_YEAR_SQL = f"""{_TT}
SELECT CAST(year(period) AS INTEGER) AS year, avg(overall_otp_pct) AS avg_otp_pct
FROM tt WHERE month(period) = (SELECT month(max(period)) FROM tt)
GROUP BY 1
"""

BEST_WORST_MONTH_SQL = f"""{_TT},
m AS (SELECT strftime(period, '%Y-%m') AS label, avg(overall_otp_pct) AS a FROM tt GROUP BY 1)
SELECT (SELECT count(label) FROM m) AS n_months,
       (SELECT label FROM m WHERE a IS NOT NULL ORDER BY a DESC, label LIMIT 1) AS best_month,
       (SELECT a FROM m WHERE a IS NOT NULL ORDER BY a DESC, label LIMIT 1) AS best_otp_pct,
       (SELECT label FROM m WHERE a IS NOT NULL ORDER BY a ASC, label LIMIT 1) AS worst_month,
       (SELECT a FROM m WHERE a IS NOT NULL ORDER BY a ASC, label LIMIT 1) AS worst_otp_pct
"""

MONTHLY_CAUSE_MIX_SQL = f"""{_DC},
p AS (SELECT period, reporting_category, sum(delays) AS delays FROM dc GROUP BY 1, 2)
SELECT period, reporting_category, delays,
       delays * 100 / nullif(sum(delays) OVER (PARTITION BY period), 0) AS share
FROM p
"""

RIDERSHIP_WEIGHTED_OTP_SQL = f"""{_LR}
SELECT period, count(*) AS lines, avg(otp_pct) AS mean_otp_pct,
       sum(otp_pct * total_passengers) FILTER (WHERE otp_pct IS NOT NULL AND total_passengers > 0)
         / nullif(sum(total_passengers) FILTER (WHERE otp_pct IS NOT NULL AND total_passengers > 0), 0)
         AS weighted_otp_pct
FROM lr WHERE period IS NOT NULL GROUP BY period
"""

RIDERSHIP_OTP_CORRELATION_SQL = f"""{_LR},
m AS (SELECT period, sum(total_passengers) AS p, avg(otp_pct) AS o FROM lr GROUP BY period)
SELECT count(*) AS n_months,
       CASE WHEN count(*) >= 2 AND stddev_pop(p) > 0 AND stddev_pop(o) > 0 THEN corr(p, o) END AS r
FROM m WHERE p IS NOT NULL AND o IS NOT NULL
"""

OTP_ROBUST_Z_SQL = f"""{_LR},
med AS (SELECT line_name, median(otp_pct) AS m FROM lr GROUP BY line_name),
mad AS (SELECT lr.line_name, median(abs(otp_pct - m)) AS d FROM lr JOIN med
        ON lr.line_name IS NOT DISTINCT FROM med.line_name GROUP BY lr.line_name)
SELECT lr.line_name, period, division, strftime(period, '%Y-%m') AS month, otp_pct, m AS median_otp,
       CASE WHEN d = 0 THEN 0.0 ELSE 0.6745 * (otp_pct - m) / d END AS z,
       abs(otp_pct - m) AS abs_dev,
       CASE WHEN (CASE WHEN d = 0 THEN 0.0 ELSE 0.6745 * (otp_pct - m) / d END) < 0
            THEN 'worse than usual' ELSE 'better than usual' END AS direction
FROM lr JOIN med ON lr.line_name IS NOT DISTINCT FROM med.line_name
JOIN mad ON lr.line_name IS NOT DISTINCT FROM mad.line_name
"""

OTP_ANOMALIES_SQL = f"""WITH z AS ({OTP_ROBUST_Z_SQL}),
f AS (SELECT * FROM z WHERE abs(z) >= 3.5 AND abs_dev >= 8)
SELECT CAST(row_number() OVER (ORDER BY z, line_name NULLS FIRST, period NULLS FIRST, division NULLS FIRST)
            AS INTEGER) AS anomaly_rank,
       line_name, period, division, f.month, otp_pct, z, abs_dev, direction, e.description AS event
FROM f LEFT JOIN service_events e ON f.month = e.month
"""

ANOMALY_SUMMARY_SQL = f"""WITH a AS ({OTP_ANOMALIES_SQL}), z AS ({OTP_ROBUST_Z_SQL})
SELECT 3.5 AS z_threshold, (SELECT count(*) FROM a) AS n_flagged, (SELECT count(*) FROM z) AS n_line_months,
       (SELECT count(event) FROM a) AS n_matched_to_events
"""

OTP_FRACTION_VIOLATIONS_SQL = f"""WITH s AS ({STG_TERMINAL_OTP_SQL})
SELECT line_name, period, otp_fraction FROM s WHERE otp_fraction < 0 OR otp_fraction > 1
"""

BOROUGH_SCORECARD_SQL = f"""{_SP}, rr AS ({MART_RIDERSHIP_RECOVERY_SQL}),
s AS (SELECT borough, count(*) AS stations,
             count(*) FILTER (WHERE reliability_tier = 'reliable') AS n_reliable,
             count(*) FILTER (WHERE reliability_tier = 'at_risk') AS n_at_risk,
             count(*) FILTER (WHERE reliability_tier = 'poor') AS n_poor,
             count(*) FILTER (WHERE reliability_tier = 'unknown') AS n_unknown
      FROM sp WHERE borough IS NOT NULL GROUP BY borough),
r AS (SELECT borough, count(*) AS complexes,
             sum(recent_ridership) * 100 / nullif(sum(baseline_2019), 0) AS recovery_pct
      FROM rr WHERE borough IS NOT NULL GROUP BY borough)
SELECT coalesce(s.borough, r.borough) AS borough, coalesce(stations, 0) AS stations,
       coalesce(n_reliable, 0) AS n_reliable, coalesce(n_at_risk, 0) AS n_at_risk,
       coalesce(n_poor, 0) AS n_poor, coalesce(n_unknown, 0) AS n_unknown,
       coalesce(complexes, 0) AS complexes, recovery_pct
FROM s FULL OUTER JOIN r ON s.borough = r.borough
"""

LINE_MONTH_SCORECARD_SQL = f"""{_LR}, da AS ({MART_DELAY_ANALYSIS_SQL}), dc AS ({MART_DELAY_CAUSES_SQL}),
top AS (SELECT line_name, period, reporting_category AS top_cause, pct_of_line_month AS top_cause_pct
        FROM (SELECT *, row_number() OVER (PARTITION BY line_name, period
                                           ORDER BY delays DESC, reporting_category) AS rn FROM dc)
        WHERE rn = 1)
SELECT lr.line_name, lr.period, lr.division, lr.otp_pct, lr.line_health_score, lr.reliability_tier,
       da.total_delays, da.delay_severity_rank, top.top_cause, top.top_cause_pct
FROM lr LEFT JOIN da ON lr.line_name = da.line_name AND lr.period = da.period
LEFT JOIN top ON lr.line_name = top.line_name AND lr.period = top.period
"""

SEASONAL_NAIVE_BACKTEST_SQL = f"""{_LR},
s AS (SELECT line_name, otp_pct AS x,
             row_number() OVER (PARTITION BY line_name ORDER BY period, division NULLS FIRST, otp_pct) AS pos,
             count(*) OVER (PARTITION BY line_name) AS n
      FROM lr WHERE period >= DATE '2021-07-01'),
l AS (SELECT *, lag(x, 12) OVER (PARTITION BY line_name ORDER BY pos) AS f FROM s WHERE n >= 33)
SELECT line_name, max(n) AS n_points, avg(abs(x - f)) AS naive_mae, sqrt(avg((x - f) * (x - f))) AS naive_rmse
FROM l WHERE pos > n - 9 GROUP BY line_name
"""

DASHBOARD_SQL = {
    "recovery_system": RECOVERY_SYSTEM_SQL,
    "recovery_by_borough": RECOVERY_BY_BOROUGH_SQL,
    "recovery_tier_counts": RECOVERY_TIER_COUNTS_SQL,
    "recovery_kpis": RECOVERY_KPIS_SQL,
    "recovery_map_points": RECOVERY_MAP_POINTS_SQL,
    "dashboard_line_options": DASHBOARD_LINE_OPTIONS_SQL,
    "reliability_filtered": RELIABILITY_FILTERED_SQL,
    "station_tier_counts": STATION_TIER_COUNTS_SQL,
    "station_marker_size": STATION_MARKER_SIZE_SQL,
    "cjt_peak_offpeak_by_line": CJT_PEAK_OFFPEAK_BY_LINE_SQL,
    "otp_year_over_year": OTP_YEAR_OVER_YEAR_SQL,
    "best_worst_month": BEST_WORST_MONTH_SQL,
    "monthly_cause_mix": MONTHLY_CAUSE_MIX_SQL,
    "ridership_weighted_otp": RIDERSHIP_WEIGHTED_OTP_SQL,
    "ridership_otp_correlation": RIDERSHIP_OTP_CORRELATION_SQL,
    "otp_robust_z": OTP_ROBUST_Z_SQL,
    "otp_anomalies": OTP_ANOMALIES_SQL,
    "anomaly_summary": ANOMALY_SUMMARY_SQL,
    "otp_fraction_violations": OTP_FRACTION_VIOLATIONS_SQL,
    "borough_scorecard": BOROUGH_SCORECARD_SQL,
    "line_month_scorecard": LINE_MONTH_SCORECARD_SQL,
    "seasonal_naive_backtest": SEASONAL_NAIVE_BACKTEST_SQL,
}

DRIVERS_PANEL_SQL = f"""{_LR}
SELECT line_name, period, otp_pct, total_passengers, wait_assessment_pct, avg_fleet_mdbf FROM lr
WHERE otp_pct IS NOT NULL AND total_passengers IS NOT NULL AND wait_assessment_pct IS NOT NULL
  AND avg_fleet_mdbf IS NOT NULL
"""

DRIVERS_PANEL_COUNTS_SQL = f"""{_LR}
SELECT count(*) FILTER (WHERE otp_pct IS NOT NULL AND total_passengers IS NOT NULL
                         AND wait_assessment_pct IS NOT NULL AND avg_fleet_mdbf IS NOT NULL) AS kept,
       count(*) FILTER (WHERE NOT (otp_pct IS NOT NULL AND total_passengers IS NOT NULL
                         AND wait_assessment_pct IS NOT NULL AND avg_fleet_mdbf IS NOT NULL)) AS dropped
FROM lr
"""

LINE_OTP_SERIES_SQL = f"""{_LR}
SELECT line_name, period, division, otp_pct AS value FROM lr
"""

ROLLING_OTP_SERIES_SQL = f"""{_TT}
SELECT line_name, period, CAST(NULL AS VARCHAR) AS division, rolling_3mo_otp_pct AS value FROM tt
"""

STATION_OTP_BY_ROUTE_SQL = f"""WITH st AS ({STG_STATIONS_SQL}), otp AS ({STG_TERMINAL_OTP_SQL}),
r AS (SELECT line_name AS route, otp_pct FROM otp
      WHERE day_type = 1 AND period = (SELECT max(period) FROM otp)),
sr AS (SELECT DISTINCT gtfs_stop_id, unnest(string_split(coalesce(daytime_routes, ''), ' ')) AS route FROM st),
per AS (SELECT gtfs_stop_id, route, otp_pct FROM sr LEFT JOIN r USING (route) WHERE route <> ''),
agg AS (SELECT gtfs_stop_id, count(*) AS n_routes, count(otp_pct) AS n_routes_reporting,
               avg(otp_pct) AS mean_route_otp_pct,
               arg_min(route, struct_pack(o := otp_pct, r := route)) FILTER (WHERE otp_pct IS NOT NULL) AS worst_route,
               min(otp_pct) AS worst_route_otp_pct
        FROM per GROUP BY gtfs_stop_id)
SELECT st.gtfs_stop_id, stop_name, borough, daytime_routes, coalesce(n_routes, 0) AS n_routes,
       coalesce(n_routes_reporting, 0) AS n_routes_reporting, mean_route_otp_pct, worst_route, worst_route_otp_pct
FROM st LEFT JOIN agg USING (gtfs_stop_id)
"""

DELAY_CAUSE_TREND_BY_LINE_SQL = f"""{_DC},
b AS (SELECT max(period) AS hi FROM dc)
SELECT line_name, reporting_category,
       sum(CASE WHEN period >= hi - INTERVAL 11 MONTH THEN delays ELSE 0.0 END) AS recent_delays,
       sum(CASE WHEN period < hi - INTERVAL 11 MONTH THEN delays ELSE 0.0 END) AS prior_delays,
       (sum(CASE WHEN period >= hi - INTERVAL 11 MONTH THEN delays ELSE 0.0 END)
        - sum(CASE WHEN period < hi - INTERVAL 11 MONTH THEN delays ELSE 0.0 END)) * 100
         / nullif(sum(CASE WHEN period < hi - INTERVAL 11 MONTH THEN delays ELSE 0.0 END), 0) AS change_pct
FROM dc, b WHERE period >= hi - INTERVAL 23 MONTH AND period <= hi
GROUP BY line_name, reporting_category
"""

DASHBOARD_SQL.update({
    "drivers_panel": DRIVERS_PANEL_SQL,
    "drivers_panel_counts": DRIVERS_PANEL_COUNTS_SQL,
    "line_otp_series": LINE_OTP_SERIES_SQL,
    "rolling_otp_series": ROLLING_OTP_SERIES_SQL,
    "station_otp_by_route": STATION_OTP_BY_ROUTE_SQL,
    "delay_cause_trend_by_line": DELAY_CAUSE_TREND_BY_LINE_SQL,
})

# The next queries leave ties open in their definition; these statements fix the same tiebreaks the
# DataFrame code uses (line name, division, complex id), so they state exactly what the jobs return.

KPI_SNAPSHOT_SQL = f"""{_LR},
l AS (SELECT * FROM lr WHERE period = (SELECT max(period) FROM lr))
SELECT max(period) AS latest_period, avg(otp_pct) AS avg_otp_pct, avg(line_health_score) AS avg_health_score,
       coalesce(sum(total_passengers), 0.0) AS total_passengers,
       arg_min(line_name, struct_pack(n := otp_pct IS NULL, o := otp_pct, l := line_name)) AS worst_line,
       min(otp_pct) AS worst_otp_pct
FROM l HAVING count(*) > 0
"""

LINE_RANKING_LATEST_SQL = f"""{_LR},
l AS (SELECT * FROM lr WHERE period = (SELECT max(period) FROM lr))
SELECT line_name, division,
       CAST(row_number() OVER (ORDER BY otp_pct ASC NULLS LAST, line_name, division) AS INTEGER) AS ranking,
       otp_pct, line_health_score, reliability_tier,
       (SELECT count(DISTINCT line_name) FROM l) AS lines_in_view, (SELECT max(otp_pct) FROM l) AS best_otp_pct
FROM l
"""

LATEST_MONTH_DETAIL_SQL = f"""{_LR},
l AS (SELECT * FROM lr WHERE period = (SELECT max(period) FROM lr))
SELECT CAST(row_number() OVER (ORDER BY line_health_score DESC NULLS LAST, line_name, division) AS INTEGER)
         AS position,
       line_name, division, otp_pct, wait_assessment_pct, cjt_pct, line_health_score, reliability_tier
FROM l
"""

RECOVERY_TOP_BOTTOM_SQL = f"""{_RR},
t AS (SELECT * FROM rr ORDER BY recovery_pct DESC NULLS LAST, station_complex_id LIMIT 5),
b AS (SELECT * FROM rr ORDER BY recovery_pct ASC NULLS LAST, station_complex_id LIMIT 5)
SELECT 'top' AS list,
       CAST(row_number() OVER (ORDER BY recovery_pct DESC, station_complex_id) AS INTEGER) AS position,
       station_complex_id, station_complex, borough, recovery_pct FROM t
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY recovery_pct DESC, station_complex_id DESC) AS INTEGER),
       station_complex_id, station_complex, borough, recovery_pct FROM b
"""

RECOVERY_EXTREMES_SQL = f"""{_RR},
lo AS (SELECT * FROM rr ORDER BY recovery_pct ASC NULLS LAST, station_complex_id LIMIT 8),
hi AS (SELECT * FROM rr ORDER BY recovery_pct DESC NULLS LAST, station_complex_id LIMIT 8)
SELECT 'lowest' AS side,
       CAST(row_number() OVER (ORDER BY recovery_pct ASC, station_complex_id) AS INTEGER) AS position,
       station_complex_id, station_complex, borough, recovery_pct, recovery_tier FROM lo
UNION ALL
SELECT 'highest', CAST(row_number() OVER (ORDER BY recovery_pct DESC, station_complex_id) AS INTEGER),
       station_complex_id, station_complex, borough, recovery_pct, recovery_tier FROM hi
"""

CAUSE_TOTALS_SQL = f"""{_DC},
p AS (SELECT reporting_category, sum(delays) AS delays FROM dc GROUP BY reporting_category),
s AS (SELECT sum(delays) AS g, count(*) AS n, arg_max(reporting_category, struct_pack(d := delays,
             c := reporting_category)) AS top FROM p)
SELECT reporting_category, replace(reporting_category, ' & Equipment', '') AS short_name, delays,
       {_rnd('delays * 100 / nullif(g, 0)', 1)} AS pct, reporting_category = top AS is_biggest,
       g AS grand_total, n AS n_categories
FROM p, s
"""

DASHBOARD_SQL.update({
    "kpi_snapshot": KPI_SNAPSHOT_SQL,
    "line_ranking_latest": LINE_RANKING_LATEST_SQL,
    "latest_month_detail": LATEST_MONTH_DETAIL_SQL,
    "recovery_top_bottom": RECOVERY_TOP_BOTTOM_SQL,
    "recovery_extremes": RECOVERY_EXTREMES_SQL,
    "cause_totals": CAUSE_TOTALS_SQL,
})

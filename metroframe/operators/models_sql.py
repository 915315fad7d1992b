"""Reference SQL for the staged tables and marts.

Each constant is one standalone query over the raw feeds, registered as views
under their table names.  The queries restate the models in plain SQL
(written for DuckDB) and serve as an independent check of the DataFrame code.
Means of two-decimal percents are taken as exact decimal sums divided by
counts, so half-up rounding of ties agrees with the DataFrame code.
"""

from __future__ import annotations

from metroframe.operators.staging import MART_COLUMNS


_COLUMNS = {
    "terminal_otp": "month, division, line, day_type, num_on_time_trips, num_sched_trips, "
                    "terminal_on_time_performance",
    "customer_journey": "month, division, line, period, num_passengers, additional_platform_time, "
                        "additional_train_time, total_apt, total_att, over_five_mins, over_five_mins_perc, "
                        "customer_journey_time",
    "trains_delayed": "month, division, line, day_type, reporting_category, delays",
    "wait_assessment": "month, division, line, day_type, period, num_timepoints_passing_wait_assessment, "
                       "num_sched_timepoints, wait_assessment",
    "mdbf": "month, division, car_class, total_miles, number_of_failures, number_of_cars, mdbf, "
            "_12_month_average_mdbf",
    "station_ridership": "month, station_complex_id, station_complex, borough, ridership, transfers, "
                         "latitude, longitude",
    "stations": "gtfs_stop_id, station_id, complex_id, division, line, stop_name, borough, cbd, "
                "daytime_routes, structure, gtfs_latitude, gtfs_longitude, north_direction_label, "
                "south_direction_label, ada",
}


def _latest(table: str, key: str, keep: str, tiebreak: str, rest=None) -> str:
    """Latest load per key; equal load times settled by the tiebreak, then ``rest``.

    ``rest`` defaults to every column, the mart columns first (as the DataFrame code orders them).
    """
    keys = [k.strip() for k in key.split(",")]
    first = [t.strip() for t in tiebreak.split(",")]
    if rest is None:
        first = list(MART_COLUMNS[table])
        others = first + [c.strip() for c in _COLUMNS[table].split(",") if c.strip() not in first]
    else:
        others = rest
    rest = [c for c in others if c not in keys + first]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in first + rest)
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY _loaded_at DESC NULLS LAST, {order}) AS rn "
            f"FROM {table} WHERE {keep}) WHERE rn = 1)")


_PARTS = "month AS period, CAST(year(month) AS INTEGER) AS period_year, CAST(month(month) AS INTEGER) AS period_month"
_LABEL = "CASE WHEN day_type = 1 THEN 'weekday' ELSE 'weekend' END AS day_type_label"


def _present(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


def _rnd(expr: str, digits: int) -> str:
    """Half-up rounding of the decimal value of a double."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def stg_terminal_otp_sql(rest=None) -> str:
    return f"""
SELECT line AS line_name, division, {_PARTS}, day_type, {_LABEL},
       num_on_time_trips, num_sched_trips,
       terminal_on_time_performance AS otp_fraction,
       {_rnd('terminal_on_time_performance * 100', 2)} AS otp_pct
FROM {_latest('terminal_otp', 'line, month, day_type', _present('terminal_on_time_performance'),
              'terminal_on_time_performance', rest=rest)}
"""


STG_TERMINAL_OTP_SQL = stg_terminal_otp_sql()

def stg_customer_journey_sql(rest=None) -> str:
    return f"""
SELECT line AS line_name, division, {_PARTS}, period AS time_period, num_passengers,
       additional_platform_time, additional_train_time, total_apt, total_att, over_five_mins,
       over_five_mins_perc, customer_journey_time AS cjt_fraction,
       {_rnd('customer_journey_time * 100', 2)} AS cjt_pct
FROM {_latest('customer_journey', 'line, month, period', _present('customer_journey_time'),
              'customer_journey_time', rest=rest)}
"""


STG_CUSTOMER_JOURNEY_SQL = stg_customer_journey_sql()

def stg_trains_delayed_sql(rest=None) -> str:
    return f"""
SELECT line AS line_name, division, {_PARTS}, day_type, {_LABEL}, reporting_category,
       CASE WHEN delays IS NULL OR isnan(delays) THEN 0.0 ELSE delays END AS delays
FROM {_latest('trains_delayed', 'line, month, day_type, reporting_category', 'line IS NOT NULL', 'delays', rest=rest)}
"""


STG_TRAINS_DELAYED_SQL = stg_trains_delayed_sql()

def stg_wait_assessment_sql(rest=None) -> str:
    return f"""
SELECT line AS line_name, division, {_PARTS}, day_type, {_LABEL}, period AS time_period,
       num_timepoints_passing_wait_assessment, num_sched_timepoints,
       wait_assessment AS wait_assessment_fraction,
       {_rnd('wait_assessment * 100', 2)} AS wait_assessment_pct
FROM {_latest('wait_assessment', 'line, month, day_type, period', _present('wait_assessment'), 'wait_assessment', rest=rest)}
"""


STG_WAIT_ASSESSMENT_SQL = stg_wait_assessment_sql()

def stg_mdbf_sql(rest=None) -> str:
    return f"""
SELECT car_class, division, {_PARTS}, total_miles, number_of_failures, number_of_cars, mdbf,
       _12_month_average_mdbf AS mdbf_12mo_avg
FROM {_latest('mdbf', 'car_class, month', _present('mdbf'), 'mdbf', rest=rest)}
"""


STG_MDBF_SQL = stg_mdbf_sql()

def stg_station_ridership_sql(rest=None) -> str:
    return f"""
SELECT station_complex_id, station_complex, borough, {_PARTS}, ridership, transfers, latitude, longitude
FROM {_latest('station_ridership', 'station_complex_id, month', _present('ridership'), 'ridership', rest=rest)}
"""


STG_STATION_RIDERSHIP_SQL = stg_station_ridership_sql()

def stg_stations_sql(rest=None) -> str:
    return f"""
SELECT gtfs_stop_id, station_id, complex_id, division, stop_name, borough AS borough_code,
       CASE borough WHEN 'M' THEN 'Manhattan' WHEN 'Bk' THEN 'Brooklyn' WHEN 'Bx' THEN 'Bronx'
                    WHEN 'Q' THEN 'Queens' WHEN 'SI' THEN 'Staten Island' ELSE borough END AS borough,
       daytime_routes, split_part(daytime_routes, ' ', 1) AS primary_route, structure,
       gtfs_latitude AS latitude, gtfs_longitude AS longitude,
       CASE WHEN regexp_full_match(ada, '[0-9]+') THEN TRY_CAST(ada AS BIGINT) END AS ada
FROM {_latest('stations', 'gtfs_stop_id', 'gtfs_latitude IS NOT NULL AND gtfs_longitude IS NOT NULL',
              'gtfs_latitude, gtfs_longitude', rest=rest)}
"""


STG_STATIONS_SQL = stg_stations_sql()


def _mean2(c: str) -> str:
    """Exact mean of a two-decimal column as a double."""
    return f"(sum(CAST({c} AS DECIMAL(24,2))) / count({c}))"


_YM = "CAST(year(period) AS INTEGER) AS period_year, CAST(month(period) AS INTEGER) AS period_month"

# Staged inputs of the marts: load-time ties settled on the columns the marts read (as the DataFrame
# code does), so the marts repeat exactly.
_MART_STG_TERMINAL_OTP = stg_terminal_otp_sql(list(MART_COLUMNS["terminal_otp"]))
_MART_STG_CUSTOMER_JOURNEY = stg_customer_journey_sql(list(MART_COLUMNS["customer_journey"]))
_MART_STG_TRAINS_DELAYED = stg_trains_delayed_sql(list(MART_COLUMNS["trains_delayed"]))
_MART_STG_WAIT_ASSESSMENT = stg_wait_assessment_sql(list(MART_COLUMNS["wait_assessment"]))
_MART_STG_MDBF = stg_mdbf_sql(list(MART_COLUMNS["mdbf"]))
_MART_STG_STATION_RIDERSHIP = stg_station_ridership_sql(list(MART_COLUMNS["station_ridership"]))
_MART_STG_STATIONS = stg_stations_sql(list(MART_COLUMNS["stations"]))

MART_DELAY_ANALYSIS_SQL = f"""
WITH stg AS ({_MART_STG_TRAINS_DELAYED}),
totals AS (SELECT line_name, period, sum(delays) AS total_delays FROM stg GROUP BY line_name, period),
w AS (
  SELECT *,
    avg(total_delays) OVER (PARTITION BY line_name ORDER BY period ASC NULLS FIRST
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3,
    lag(total_delays) OVER (PARTITION BY line_name ORDER BY period ASC NULLS FIRST) AS prev,
    rank() OVER (PARTITION BY period ORDER BY total_delays DESC) AS rk
  FROM totals)
SELECT line_name, period, {_YM}, total_delays, {_rnd('r3', 1)} AS rolling_3mo_avg_delays,
       prev AS prev_month_delays,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE {_rnd('(total_delays - prev) * 100 / prev', 1)} END AS mom_pct_change,
       CAST(rk AS INTEGER) AS delay_severity_rank
FROM w
"""

MART_DELAY_CAUSES_SQL = f"""
WITH stg AS ({_MART_STG_TRAINS_DELAYED}),
base AS (SELECT line_name, period, reporting_category, sum(delays) AS delays
         FROM stg GROUP BY line_name, period, reporting_category),
w AS (SELECT *,
        sum(delays) OVER (PARTITION BY line_name, period) AS lm,
        sum(delays) OVER (PARTITION BY period, reporting_category) AS mc,
        sum(delays) OVER (PARTITION BY period) AS m
      FROM base)
SELECT line_name, period, {_YM}, reporting_category, delays,
       CASE WHEN lm = 0 THEN NULL ELSE {_rnd('delays * 100 / lm', 1)} END AS pct_of_line_month,
       CASE WHEN m = 0 THEN NULL ELSE {_rnd('mc * 100 / m', 1)} END AS pct_of_system_month
FROM w WHERE period IS NOT NULL AND reporting_category IS NOT NULL
"""

_DEC = "DECIMAL(38,12)"

MART_LINE_RELIABILITY_SQL = f"""
WITH otp AS ({_MART_STG_TERMINAL_OTP}),
wa AS ({_MART_STG_WAIT_ASSESSMENT}),
cj AS ({_MART_STG_CUSTOMER_JOURNEY}),
fleet_stg AS ({_MART_STG_MDBF}),
o AS (SELECT line_name, period, division, {_mean2('otp_pct')} AS o
      FROM otp WHERE day_type = 1 GROUP BY line_name, period, division),
w AS (SELECT line_name, period, {_mean2('wait_assessment_pct')} AS w
      FROM wa WHERE day_type = 1 GROUP BY line_name, period),
j AS (SELECT line_name, period, {_mean2('cjt_pct')} AS j, sum(num_passengers) AS total_passengers
      FROM cj GROUP BY line_name, period),
f AS (SELECT CASE WHEN division = 'A' THEN 'A DIVISION' ELSE 'B DIVISION' END AS fdiv, period AS fperiod,
             avg(mdbf) AS f
      FROM fleet_stg GROUP BY 1, 2)
SELECT o.line_name, o.period, {_YM}, o.division,
       {_rnd('o', 2)} AS otp_pct, {_rnd('w', 2)} AS wait_assessment_pct, {_rnd('j', 2)} AS cjt_pct,
       total_passengers, {_rnd('f', 0)} AS avg_fleet_mdbf,
       CAST(round(0.5 * CAST(o AS {_DEC}) + 0.3 * CAST(coalesce(w, o) AS {_DEC})
                  + 0.2 * CAST(coalesce(j, o) AS {_DEC}), 2) AS DOUBLE) AS line_health_score,
       CASE WHEN o >= 90 THEN 'reliable' WHEN o >= 80 THEN 'at_risk' ELSE 'poor' END AS reliability_tier
FROM o
LEFT JOIN w USING (line_name, period)
LEFT JOIN j USING (line_name, period)
LEFT JOIN f ON o.division = f.fdiv AND o.period = f.fperiod
"""

MART_TIME_TRENDS_SQL = f"""
WITH otp AS ({_MART_STG_TERMINAL_OTP}),
cj AS ({_MART_STG_CUSTOMER_JOURNEY}),
t AS (SELECT line_name, period,
        sum(CASE WHEN day_type = 1 THEN CAST(otp_pct AS DECIMAL(24,2)) END)
          / count(CASE WHEN day_type = 1 THEN otp_pct END) AS wk,
        sum(CASE WHEN day_type = 2 THEN CAST(otp_pct AS DECIMAL(24,2)) END)
          / count(CASE WHEN day_type = 2 THEN otp_pct END) AS we,
        CAST(sum(CAST(otp_pct AS DECIMAL(24,2))) AS {_DEC}) AS s, count(otp_pct) AS n
      FROM otp GROUP BY line_name, period),
r AS (SELECT *, s / n AS overall,
        sum(CAST(s / n AS {_DEC})) OVER (PARTITION BY line_name ORDER BY period ASC NULLS FIRST
                                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
        / count(*) OVER (PARTITION BY line_name ORDER BY period ASC NULLS FIRST
                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling
      FROM t),
c AS (SELECT line_name, period,
        sum(CASE WHEN time_period = 'peak' THEN CAST(cjt_pct AS DECIMAL(24,2)) END)
          / count(CASE WHEN time_period = 'peak' THEN cjt_pct END) AS peak,
        sum(CASE WHEN time_period = 'offpeak' THEN CAST(cjt_pct AS DECIMAL(24,2)) END)
          / count(CASE WHEN time_period = 'offpeak' THEN cjt_pct END) AS offpeak
      FROM cj GROUP BY line_name, period)
SELECT line_name, period, {_YM}, {_rnd('wk', 2)} AS weekday_otp_pct, {_rnd('we', 2)} AS weekend_otp_pct,
       {_rnd('overall', 2)} AS overall_otp_pct, {_rnd('rolling', 2)} AS rolling_3mo_otp_pct,
       {_rnd('peak', 2)} AS peak_cjt_pct, {_rnd('offpeak', 2)} AS offpeak_cjt_pct
FROM r LEFT JOIN c USING (line_name, period)
"""

MART_STATION_PERFORMANCE_SQL = f"""
WITH st AS ({_MART_STG_STATIONS}),
otp AS ({_MART_STG_TERMINAL_OTP}),
sr AS ({_MART_STG_STATION_RIDERSHIP}),
route AS (SELECT line_name AS primary_route, otp_fraction, otp_pct FROM otp
          WHERE day_type = 1 AND period = (SELECT max(period) FROM otp)),
rid AS (SELECT station_complex_id, avg(ridership) AS avg_monthly_ridership FROM sr
        WHERE period >= (SELECT max(period) FROM sr) - INTERVAL 12 MONTH GROUP BY station_complex_id)
SELECT gtfs_stop_id, stop_name, borough, division, st.primary_route, daytime_routes, latitude, longitude,
       ada, otp_fraction, otp_pct,
       CASE WHEN otp_pct IS NULL THEN 'unknown' WHEN otp_pct >= 90 THEN 'reliable'
            WHEN otp_pct >= 80 THEN 'at_risk' ELSE 'poor' END AS reliability_tier,
       avg_monthly_ridership
FROM st LEFT JOIN route ON st.primary_route = route.primary_route
LEFT JOIN rid ON CAST(st.complex_id AS VARCHAR) = rid.station_complex_id
"""

MART_RIDERSHIP_RECOVERY_SQL = f"""
WITH sr AS ({_MART_STG_STATION_RIDERSHIP}),
b AS (SELECT station_complex_id, avg(ridership) AS b, max(station_complex) AS station_complex,
             max(borough) AS borough
      FROM sr WHERE period_year = 2019 GROUP BY station_complex_id),
r AS (SELECT station_complex_id, avg(ridership) AS r, max(latitude) AS latitude, max(longitude) AS longitude
      FROM sr WHERE period >= (SELECT max(period) FROM sr) - INTERVAL 12 MONTH GROUP BY station_complex_id)
SELECT station_complex_id, station_complex, borough, latitude, longitude,
       {_rnd('b', 0)} AS baseline_2019, {_rnd('r', 0)} AS recent_ridership,
       {_rnd('r * 100 / b', 1)} AS recovery_pct,
       CASE WHEN r / b >= 1.0 THEN 'fully_recovered' WHEN r / b >= 0.85 THEN 'nearly_recovered'
            WHEN r / b >= 0.70 THEN 'lagging' ELSE 'depressed' END AS recovery_tier
FROM b JOIN r USING (station_complex_id)
WHERE b > 0
"""

MODEL_SQL = {
    "stg_terminal_otp": STG_TERMINAL_OTP_SQL,
    "stg_customer_journey": STG_CUSTOMER_JOURNEY_SQL,
    "stg_trains_delayed": STG_TRAINS_DELAYED_SQL,
    "stg_wait_assessment": STG_WAIT_ASSESSMENT_SQL,
    "stg_mdbf": STG_MDBF_SQL,
    "stg_station_ridership": STG_STATION_RIDERSHIP_SQL,
    "stg_stations": STG_STATIONS_SQL,
    "mart_delay_analysis": MART_DELAY_ANALYSIS_SQL,
    "mart_delay_causes": MART_DELAY_CAUSES_SQL,
    "mart_line_reliability": MART_LINE_RELIABILITY_SQL,
    "mart_time_trends": MART_TIME_TRENDS_SQL,
    "mart_station_performance": MART_STATION_PERFORMANCE_SQL,
    "mart_ridership_recovery": MART_RIDERSHIP_RECOVERY_SQL,
}

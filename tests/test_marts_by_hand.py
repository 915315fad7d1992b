"""Marts and reports on a few rows each, with results worked out by hand."""

import datetime as dt

from metroframe.operators import audit, marts, scorecards, serving

APR, MAY, JUN = (dt.date(2026, m, 1) for m in (4, 5, 6))
A, B = "A DIVISION", "B DIVISION"


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_line_health_blends_the_means_and_falls_back_to_otp(spark):
    otp = spark.createDataFrame([("1", MAY, A, 1, 91.0), ("1", MAY, A, 2, 10.0), ("G", MAY, B, 1, 80.0)],
                                "line_name string, period date, division string, day_type long, otp_pct double")
    wait = spark.createDataFrame([("1", MAY, 1, 80.0), ("1", MAY, 1, 70.0), ("1", MAY, 2, 0.0)],
                                 "line_name string, period date, day_type long, wait_assessment_pct double")
    journey = spark.createDataFrame([("1", MAY, 85.0, 100.0), ("1", MAY, 86.0, 300.0)],
                                    "line_name string, period date, cjt_pct double, num_passengers double")
    fleet = spark.createDataFrame([("A", MAY, 100.0), ("A", MAY, 201.0), (None, MAY, 50.0), ("A", APR, 9.0)],
                                  "division string, period date, mdbf double")
    got = marts.line_reliability(otp, wait, journey, fleet)
    # 0.5 * 91 + 0.3 * 75 + 0.2 * 85.5 = 85.1; line G has its punctuality only.
    assert _rows(got, "line_name", "period_year", "period_month", "division", "otp_pct", "wait_assessment_pct", "cjt_pct",
                 "total_passengers", "avg_fleet_mdbf", "line_health_score", "reliability_tier") == [
        ("1", 2026, 5, A, 91.0, 75.0, 85.5, 400.0, 151.0, 85.1, "reliable"),
        ("G", 2026, 5, B, 80.0, None, None, None, 50.0, 80.0, "at_risk")]


def test_time_trends_roll_over_three_reported_months(spark):
    months = [dt.date(2026, m, 1) for m in (1, 2, 3, 5)]
    otp = spark.createDataFrame(
        [("1", months[0], 1, 90.0), ("1", months[0], 2, 80.0), ("1", months[1], 1, 70.0), ("1", months[2], 2, 61.0), ("1", months[3], 1, 100.0)],
        "line_name string, period date, day_type long, otp_pct double")
    journey = spark.createDataFrame([("1", months[0], "peak", 60.0), ("1", months[0], "peak", 70.0), ("1", months[0], "offpeak", 90.0)],
                                    "line_name string, period date, time_period string, cjt_pct double")
    assert _rows(marts.time_trends(otp, journey), "period_month", "weekday_otp_pct", "weekend_otp_pct", "overall_otp_pct",
                 "rolling_3mo_otp_pct", "peak_cjt_pct", "offpeak_cjt_pct") == [
        (1, 90.0, 80.0, 85.0, 85.0, 65.0, 90.0), (2, 70.0, None, 70.0, 77.5, None, None),
        (3, None, 61.0, 61.0, 72.0, None, None), (5, 100.0, None, 100.0, 77.0, None, None)]


def test_stations_get_the_latest_weekday_otp_and_a_year_of_ridership(spark):
    stations = spark.createDataFrame(
        [("s1", "First", "Bronx", A, "1", "1 2", 40.0, -73.0, 1, 10), ("s2", "Second", "Queens", A, "2", "2", 41.0, -74.0, None, None)],
        "gtfs_stop_id string, stop_name string, borough string, division string, primary_route string, daytime_routes string, "
        "latitude double, longitude double, ada int, complex_id long")
    otp = spark.createDataFrame([("1", APR, 1, 0.95, 95.0), ("1", MAY, 1, 0.85, 85.0), ("1", MAY, 2, 0.5, 50.0), ("2", APR, 1, 0.99, 99.0)],
                                "line_name string, period date, day_type long, otp_fraction double, otp_pct double")
    ridership = spark.createDataFrame(  # the window holds both its ends
        [("10", dt.date(2025, 4, 1), 9000.0), ("10", dt.date(2025, 5, 1), 100.0), ("10", MAY, 300.0)],
        "station_complex_id string, period date, ridership double")
    assert _rows(marts.station_performance(stations, otp, ridership), "gtfs_stop_id", "otp_fraction", "otp_pct",
                 "reliability_tier", "avg_monthly_ridership") == [
        ("s1", 0.85, 85.0, "at_risk", 200.0), ("s2", None, None, "unknown", None)]


def test_recovery_needs_a_baseline_and_recent_months(spark):
    row = lambda i, period, n: (i, f"Station {i}", "Bronx", period, period.year, n, 40.0, -73.0)
    old, older = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    ridership = spark.createDataFrame(
        [row("10", old, 100.0), row("10", older, 200.0), row("10", dt.date(2024, 1, 1), 9.0), row("10", APR, 120.0), row("10", MAY, 135.0),
         row("11", old, 0.0), row("11", MAY, 50.0), row("12", MAY, 50.0), row("13", old, 50.0), row("14", old, 200.0), row("14", MAY, 100.0)],
        "station_complex_id string, station_complex string, borough string, period date, period_year int, ridership double, "
        "latitude double, longitude double")
    assert _rows(marts.ridership_recovery(ridership), "station_complex_id", "station_complex", "baseline_2019", "recent_ridership",
                 "recovery_pct", "recovery_tier") == [
        ("10", "Station 10", 150.0, 128.0, 85.0, "nearly_recovered"), ("14", "Station 14", 200.0, 100.0, 50.0, "depressed")]


def test_scorecards(spark):
    reliability = spark.createDataFrame(
        [("1", MAY, A, 90.0, 88.0, "reliable", 100.0), ("2", MAY, A, 60.0, 61.0, "poor", 300.0),
         ("3", MAY, A, None, None, "poor", 50.0), ("4", MAY, A, 81.0, 80.0, "at_risk", None)],
        "line_name string, period date, division string, otp_pct double, line_health_score double, reliability_tier string, "
        "total_passengers double")
    assert _rows(scorecards.weighted_otp(reliability), "period", "lines", "mean_otp_pct", "weighted_otp_pct") == [(MAY, 4, 77.0, 67.5)]

    delays = spark.createDataFrame([("1", MAY, 60.0, 1)], "line_name string, period date, total_delays double, delay_severity_rank int")
    causes = spark.createDataFrame([("1", MAY, "Signals", 30.0, 50.0), ("1", MAY, "Crew", 30.0, 50.0)],
                                   "line_name string, period date, reporting_category string, delays double, pct_of_line_month double")
    scored = scorecards.line_month(reliability.where("line_name < '3'"), delays, causes)
    assert _rows(scored, "line_name", "line_health_score", "total_delays", "delay_severity_rank", "top_cause", "top_cause_pct") == [
        ("1", 88.0, 60.0, 1, "Crew", 50.0), ("2", 61.0, None, None, None, None)]

    stations = spark.createDataFrame([("Bronx", "reliable"), ("Bronx", "unknown"), (None, "poor")], "borough string, reliability_tier string")
    recovery = spark.createDataFrame([("Bronx", 50.0, 100.0), ("Bronx", 100.0, 100.0), ("Queens", 10.0, 40.0)],
                                     "borough string, recent_ridership double, baseline_2019 double")
    assert _rows(scorecards.borough(stations, recovery), "borough", "stations", "n_reliable", "n_at_risk", "n_poor", "n_unknown",
                 "complexes", "recovery_pct") == [("Bronx", 2, 1, 0, 0, 1, 2, 75.0), ("Queens", 0, 0, 0, 0, 0, 1, 25.0)]


def test_revision_audit_counts_repeated_and_changed_keys(spark):
    values = {"1": [0.9, 0.9], "2": [0.9, 0.8, 0.8], "3": [None, 0.7], "4": [0.5], None: [0.1, 0.1]}
    raw = spark.createDataFrame([(MAY, line, 1, v) for line, found in values.items() for v in found],
                                "month date, line string, day_type long, terminal_on_time_performance double")
    assert _rows(audit.revisions(raw, "terminal_otp"), "*") == [("terminal_otp", MAY, 4, 5, 2)]


def test_year_over_year_compares_the_latest_month_of_the_year(spark):
    trends = spark.createDataFrame([(dt.date(2025, 5, 1), 80.0), (dt.date(2025, 5, 1), 90.0), (MAY, 70.0), (APR, 1.0)],
                                   "period date, overall_otp_pct double")
    assert _rows(serving.year_over_year(trends), "year", "avg_otp_pct") == [(2025, 85.0), (2026, 70.0)]


def test_cause_mix_shares_of_a_month(spark):
    causes = spark.createDataFrame([(MAY, "Signals", 30.0), (MAY, "Signals", 10.0), (MAY, "Crew", 60.0), (JUN, "Crew", 0.0)],
                                   "period date, reporting_category string, delays double")
    assert _rows(serving.monthly_cause_mix(causes), "period", "reporting_category", "delays", "share") == [
        (MAY, "Crew", 60.0, 60.0), (MAY, "Signals", 40.0, 40.0), (JUN, "Crew", 0.0, None)]

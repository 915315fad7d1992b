"""Plan properties that matter at scale, read from the formatted physical plans."""

import contextlib
import io
import re

from metroframe.plans import models, quality


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_latest_wins_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(models.stg_station_ridership(spark, sf001))
    tree = plan.split("\n\n")[0]
    # A partial WindowGroupLimit sits below the exchange and a final one above it.
    assert tree.count("WindowGroupLimit") >= 2
    lines = tree.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_mart_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(models.mart_line_reliability(spark, sf001))
    schemas = _read_schemas(plan)
    journey = [s for s in schemas if "customer_journey_time" in s]
    assert journey and all("total_apt" not in s and "over_five_mins" not in s for s in journey)
    otp = [s for s in schemas if "terminal_on_time_performance" in s]
    assert otp and all("num_sched_trips" not in s for s in otp)


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(models.mart_line_reliability(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(day_type,1)" in p for p in pushed)


def test_no_window_over_a_whole_raw_table(spark, sf001):
    for job in (models.mart_delay_analysis, models.mart_delay_causes, models.mart_time_trends,
                models.mart_line_reliability, models.mart_ridership_recovery, models.stg_terminal_otp):
        plan = _plan(job(spark, sf001))
        windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: .*\nArguments: (.*)", plan)
        assert windows
        for args in windows:
            # windowspecdefinition(partition keys..., ordering..., frame): the first argument must be
            # a partition key, not an ordering (ASC/DESC) or the frame itself.
            for first in re.findall(r"windowspecdefinition\(([^,]*)", args):
                assert "ASC" not in first and "DESC" not in first and "windowframe" not in first, args


def test_marts_equal_with_shared_staging(spark, data_root):
    from metroframe.plans.layers import MART_TABLES, Layers
    from tests.rows import assert_same_rows
    odd = f"{data_root}/odd"
    pruned, shared = Layers(spark, odd), Layers(spark, odd, share_staging=True)
    for name in MART_TABLES:
        assert_same_rows(pruned.get(name).collect(), shared.get(name).collect())


def test_coverage_gaps_read_only_keys_and_measurements(spark, sf001):
    plan = _plan(quality.feed_coverage_gaps(spark, sf001))
    schemas = _read_schemas(plan)
    assert len(schemas) == 6 and all(s.count(":") <= 3 and "_loaded_at" not in s for s in schemas)
    assert "WindowGroupLimit" not in plan

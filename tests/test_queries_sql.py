"""Recovery, dashboard, scorecard and anomaly queries agree with their reference SQL."""

import pytest

from metroframe.plans import dashboard, quality, studies
from metroframe.plans.dashboard_sql import DASHBOARD_SQL
from tests.rows import assert_same_rows, duck

JOBS = {**{n: getattr(dashboard, n) for n in dir(dashboard) if not n.startswith("_")},
        "otp_fraction_violations": quality.otp_fraction_violations,
        "ridership_otp_correlation": studies.ridership_otp_correlation,
        "seasonal_naive_backtest": studies.seasonal_naive_backtest,
        "drivers_panel": studies.drivers_panel, "drivers_panel_counts": studies.drivers_panel_counts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DASHBOARD_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    res = duck(data_dir).execute(DASHBOARD_SQL[name])
    assert [d[0] for d in res.description] == df.columns
    assert_same_rows(df.collect(), res.fetchall(), rel=1e-9, abs_tol=1e-9)

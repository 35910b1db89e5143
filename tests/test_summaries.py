"""Summary queries against their DuckDB statements, on two scales and the
table copy that carries NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from wattline.plans import summaries as q

CASES = [
    (q.daily_summary, q.DAILY_SUMMARY_SQL),
    (q.daily_summary_local, q.DAILY_SUMMARY_LOCAL_SQL),
    (q.monthly_summary, q.MONTHLY_SUMMARY_SQL),
    (q.monthly_summary_local, q.MONTHLY_SUMMARY_LOCAL_SQL),
    (q.daily_balance, q.DAILY_BALANCE_SQL),
    (q.daily_balance_local, q.DAILY_BALANCE_LOCAL_SQL),
    (q.daily_gas_usage, q.DAILY_GAS_USAGE_SQL),
    (q.fleet_daily_usage, q.FLEET_DAILY_USAGE_SQL),
    (q.fleet_monthly_usage, q.FLEET_MONTHLY_USAGE_SQL),
    (q.top_importers_month, q.TOP_IMPORTERS_MONTH_SQL),
    (q.latest_summary_days, q.LATEST_SUMMARY_DAYS_SQL),
    (q.hourly_usage_local, q.HOURLY_USAGE_LOCAL_SQL),
    (q.daily_peak_power, q.DAILY_PEAK_POWER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_matches_sql(spark, root_mid, root_odd, fn, sql, scale):
    root = root_mid if scale == "mid" else root_odd
    assert_same(fn(spark, root), duck_for(root), sql)


@pytest.mark.parametrize("tz", [None, "Europe/Amsterdam"])
def test_month_is_rolled_up_days(spark, root_odd, tz):
    from tests.compare import spark_rows
    from wattline.operators.summaries import roll_up, summarize
    from wattline.sources.tables import readings
    r = readings(spark, root_odd)
    assert spark_rows(roll_up(summarize(r, "day", tz), "day", "month")) == \
        spark_rows(summarize(r, "month", tz))

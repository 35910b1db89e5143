"""Dashboard panels against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from wattline.plans import dashboards as q

CASES = [
    (q.year_by_month, q.YEAR_BY_MONTH_SQL, 12),
    (q.two_years_by_month, q.TWO_YEARS_BY_MONTH_SQL, 23),
    (q.year_by_month_signed, q.YEAR_BY_MONTH_SIGNED_SQL, 12),
    (q.last_n_days, q.LAST_N_DAYS_SQL, 14),
    (q.current_day_usage, q.CURRENT_DAY_USAGE_SQL, 1),
    (q.current_month_usage, q.CURRENT_MONTH_USAGE_SQL, 1),
]


@pytest.mark.parametrize("fn,sql,per_meter", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_matches_sql(spark, root_mid, root_odd, fn, sql, per_meter, scale):
    root = root_mid if scale == "mid" else root_odd
    df = fn(spark, root)
    n = assert_same(df, duck_for(root), sql)
    meters = df.select("meter_id").distinct().count()
    assert n == meters * per_meter

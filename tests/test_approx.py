"""Approximate queries against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck_for
from wattline.plans import monitoring


@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_percentiles_within_one_percent_rank(spark, root_mid, root_odd, scale):
    root = root_mid if scale == "mid" else root_odd
    got = {(r.meter_id, r.month.replace(tzinfo=None)): r
           for r in monitoring.approx_power_percentiles(spark, root).collect()}
    con = duck_for(root)
    groups = con.execute("""
        SELECT meter_id, date_trunc('month', timezone('UTC', tm)) AS month,
               list(pwr ORDER BY pwr) AS v
        FROM readings WHERE tm IS NOT NULL AND pwr IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(groups) == len(got)
    for meter, month, values in groups:
        row = got[(meter, month)]
        n = len(values)
        assert row.n == n
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            exact = math.ceil(q * n)
            v = getattr(row, name)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n, (meter, month, name)


def test_reporting_meters_within_five_percent(spark, root_mid):
    got = {r.day.replace(tzinfo=None): r.meters_estimate
           for r in monitoring.approx_reporting_meters_per_day(spark, root_mid).collect()}
    exact = dict(duck_for(root_mid).execute("""
        SELECT date_trunc('day', timezone('UTC', tm)), count(DISTINCT meter_id)
        FROM readings WHERE tm IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n

"""Calendar bounds around clock changes, without Spark."""

from __future__ import annotations

from datetime import datetime, timezone

from wattline.functions.periods import (
    current_bucket, period_starts, utc_bounds, wall_to_utc, whole_buckets_inside,
)
from wattline.plans.jobs import shift_instant

UTC = timezone.utc
AMS = "Europe/Amsterdam"


def test_local_day_bounds_across_spring_change():
    lo, hi = utc_bounds(datetime(2024, 3, 31), datetime(2024, 3, 31), "day", AMS)
    assert (lo, hi) == (datetime(2024, 3, 30, 23, tzinfo=UTC), datetime(2024, 3, 31, 22, tzinfo=UTC))


def test_last_days_and_year_months():
    as_of = datetime(2024, 11, 15, 12, tzinfo=UTC)
    days = period_starts(as_of, "day", AMS, back=13, ahead=0)
    assert days[0] == datetime(2024, 11, 2) and days[-1] == datetime(2024, 11, 15) and len(days) == 14
    assert current_bucket(datetime(2024, 12, 31, 23, 30, tzinfo=UTC), "month", AMS) == datetime(2025, 1, 1)
    assert wall_to_utc(datetime(2024, 7, 1), AMS) == datetime(2024, 6, 30, 22, tzinfo=UTC)


def test_refresh_windows():
    as_of = datetime(2024, 11, 15, 12, tzinfo=UTC)
    lo, hi = shift_instant(as_of, 740, "days"), shift_instant(as_of, 1, "hours")
    assert whole_buckets_inside(lo, hi, "day", None) == (datetime(2022, 11, 7), datetime(2024, 11, 14))
    lo, hi = shift_instant(as_of, 3, "months"), shift_instant(as_of, 1, "days")
    assert lo == datetime(2024, 8, 15, 12, tzinfo=UTC)
    assert whole_buckets_inside(lo, hi, "month", None) == (datetime(2024, 9, 1), datetime(2024, 10, 1))
    assert whole_buckets_inside(as_of, as_of, "day", None) is None

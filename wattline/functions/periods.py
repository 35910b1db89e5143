"""Calendar buckets and period bounds.

Two kinds of period exist. UTC buckets (``tz=None``) are instants at UTC
midnight or the UTC first of the month. Local buckets (``tz="Europe/..."``)
are wall times without zone: the local midnight or first of the month that
holds the instant, so local days last 23 or 25 hours at clock changes.

Range filters never wrap ``tm`` in a function: the bounds of a period are
worked out once on the driver as UTC instants and compared with the bare
column, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
UNITS = ("hour", "day", "month", "year")


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(tm: Column | str, tz: str | Column) -> Column:
    """Local wall time (timestamp_ntz) in ``tz`` of a UTC instant column; a
    column as ``tz`` gives each row its own zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), as_col(tm).cast("timestamp_ntz"))


def bucket(tm: Column | str, unit: str, tz: str | Column | None = None) -> Column:
    """Start of the ``unit`` bucket holding ``tm``.

    With ``tz=None`` the result is a UTC instant (timestamp); otherwise it
    is the local wall time (timestamp_ntz) that starts the local bucket.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    tm = as_col(tm)
    if tz is None:
        return F.date_trunc(unit.upper(), tm)
    wall = wall_time(tm, tz)
    if unit == "hour":
        return F.date_trunc("HOUR", wall).cast("timestamp_ntz")
    day = F.to_date(wall)
    if unit == "day":
        return day.cast("timestamp_ntz")
    return F.trunc(day, "MM" if unit == "month" else "YEAR").cast("timestamp_ntz")


def _as_utc(ts: datetime) -> datetime:
    if ts.tzinfo is None:
        raise ValueError("as_of must carry a time zone")
    return ts.astimezone(UTC)


def truncate_wall(wall: datetime, unit: str) -> datetime:
    if unit == "hour":
        return wall.replace(minute=0, second=0, microsecond=0)
    if unit == "day":
        return wall.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "month":
        return wall.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    if unit == "year":
        return wall.replace(month=1, day=1, hour=0, minute=0, second=0, microsecond=0)
    raise ValueError(f"unknown unit {unit!r}")


def shift_wall(wall: datetime, unit: str, n: int) -> datetime:
    """Move a naive wall time by ``n`` calendar units; a day that the month
    lacks becomes its last one."""
    if unit == "hour":
        return wall + timedelta(hours=n)
    if unit == "day":
        return wall + timedelta(days=n)
    if unit == "month":
        months = wall.year * 12 + (wall.month - 1) + n
        year, month = months // 12, months % 12 + 1
        return wall.replace(year=year, month=month, day=min(wall.day, calendar.monthrange(year, month)[1]))
    if unit == "year":
        return shift_wall(wall, "month", 12 * n)
    raise ValueError(f"unknown unit {unit!r}")


def wall_to_utc(wall: datetime, tz: str | None) -> datetime:
    """UTC instant of a naive wall time in ``tz`` (UTC when ``tz`` is None)."""
    zone = ZoneInfo(tz) if tz else UTC
    return wall.replace(tzinfo=zone).astimezone(UTC)


def current_bucket(as_of: datetime, unit: str, tz: str | None) -> datetime:
    """Naive wall time starting the ``unit`` bucket that holds ``as_of``."""
    zone = ZoneInfo(tz) if tz else UTC
    wall = _as_utc(as_of).astimezone(zone).replace(tzinfo=None)
    return truncate_wall(wall, unit)


def period_starts(as_of: datetime, unit: str, tz: str | None,
                  back: int, ahead: int) -> list[datetime]:
    """Bucket starts (naive wall times) from ``back`` units before the
    current bucket through ``ahead`` units after it, inclusive."""
    here = current_bucket(as_of, unit, tz)
    return [shift_wall(here, unit, k) for k in range(-back, ahead + 1)]


def utc_bounds(first_start: datetime, last_start: datetime, unit: str,
               tz: str | None) -> tuple[datetime, datetime]:
    """Half-open UTC instant range ``[lo, hi)`` covering the buckets from
    ``first_start`` through ``last_start`` (naive wall times)."""
    return (wall_to_utc(first_start, tz),
            wall_to_utc(shift_wall(last_start, unit, 1), tz))


def in_range(tm: Column | str, lo: datetime | None, hi: datetime | None) -> Column:
    """``lo <= tm < hi`` against literals, so the scan can skip row groups."""
    tm = as_col(tm)
    cond = tm.isNotNull()
    if lo is not None:
        cond = cond & (tm >= F.lit(_as_utc(lo)))
    if hi is not None:
        cond = cond & (tm < F.lit(_as_utc(hi)))
    return cond


# Date partition column of a readings table laid out by UTC date of tm.
DATE_PARTITION = "tm_date"


def range_filter(df, lo: datetime | None, hi: datetime | None, col: str = "tm"):
    """``df`` restricted to ``lo <= col < hi``. When the table is partitioned
    by the UTC date of ``tm`` the same bounds are put on that column too, so
    Spark lists and reads only the date folders in range."""
    cond = in_range(col, lo, hi)
    if col == "tm" and DATE_PARTITION in df.columns:
        if lo is not None:
            cond = cond & (F.col(DATE_PARTITION) >= F.lit(_as_utc(lo).date()))
        if hi is not None:
            cond = cond & (F.col(DATE_PARTITION) <= F.lit(_as_utc(hi).date()))
    return df.filter(cond)


def bucket_literal(start: datetime, tz: str | None) -> Column:
    """A bucket start as a column literal of the matching type."""
    if tz is None:
        return F.lit(wall_to_utc(start, None))
    return F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def whole_buckets_inside(lo: datetime, hi: datetime, unit: str,
                         tz: str | None) -> tuple[datetime, datetime] | None:
    """First and last bucket start (wall times) of the buckets lying wholly
    inside the instant window ``[lo, hi)``; None when there are none."""
    zone = ZoneInfo(tz) if tz else UTC
    lo_wall = _as_utc(lo).astimezone(zone).replace(tzinfo=None)
    first = truncate_wall(lo_wall, unit)
    if wall_to_utc(first, tz) < _as_utc(lo):
        first = shift_wall(first, unit, 1)
    hi_wall = _as_utc(hi).astimezone(zone).replace(tzinfo=None)
    end = truncate_wall(hi_wall, unit)  # the bucket holding hi is not whole
    last = shift_wall(end, unit, -1)
    if wall_to_utc(shift_wall(last, unit, 1), tz) > _as_utc(hi):
        last = shift_wall(last, unit, -1)
    if last < first:
        return None
    return first, last


def to_date(ts: datetime) -> date:
    return date(ts.year, ts.month, ts.day)

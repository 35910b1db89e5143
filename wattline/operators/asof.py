"""Values as last known: the latest value at or before a moment, per meter.

A window over a meter's whole history would put it in one task. Windows here
run per meter and day; what a day starts with comes from a table with one row
per meter and day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.periods import UTC, range_filter
from wattline.functions.registers import TIE_COLUMNS, representative_order


def representatives_by_day(readings: DataFrame, cols: list[str]) -> DataFrame:
    """``meter_id, _day, tm`` and ``cols`` of the row that represents each
    ``(meter_id, tm)``; rows without a time are left out."""
    keep = sorted((set(cols) | set(TIE_COLUMNS)) - {"meter_id", "tm"})
    rows = (readings.filter(F.col("tm").isNotNull()).select("meter_id", "tm", *keep)
            .withColumn("_day", F.date_trunc("DAY", "tm")))
    w = Window.partitionBy("meter_id", "_day").orderBy("tm", *representative_order())
    return (rows.withColumn("_before", F.lag("tm").over(w))
            .filter(F.col("_before").isNull() | (F.col("_before") != F.col("tm")))
            .select("meter_id", "_day", "tm", *cols))


def last_known(rows: DataFrame, cols: list[str], order: list[str] | None = None,
               current: bool = True) -> DataFrame:
    """Add ``known_<col>``: each column's latest non-NULL value in time order
    per meter, up to the row itself or, without ``current``, up to the one before.

    ``rows`` hold ``meter_id, tm`` and its UTC day ``_day``; ``order`` names
    the columns that settle their order (``tm`` alone by default)."""
    order = order or ["tm"]
    w = (Window.partitionBy("meter_id", "_day").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, 0 if current else -1))
    inside = rows.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_in_{c}") for c in cols])
    ends = inside.groupBy("meter_id", "_day").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_end_{c}") for c in cols])
    earlier = Window.partitionBy("meter_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("meter_id", "_day", *[
        F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_start_{c}") for c in cols])
    return inside.join(starts, ["meter_id", "_day"]).select(
        *rows.columns, *[F.coalesce(f"_in_{c}", f"_start_{c}").alias(f"known_{c}") for c in cols])


def readings_at(instants: DataFrame, readings: DataFrame, cols: list[str],
                max_age: timedelta) -> DataFrame:
    """Each distinct ``(meter_id, tm)`` of ``instants`` with ``reading``, a struct
    of ``tm`` and ``cols`` of the meter's latest reading at or before it, NULL
    if there is none younger than ``max_age``.

    Readings and instants go through one shuffle as one ordered sequence. Only
    readings of the meters asked for, in the range asked for, take part."""
    asked = instants.select("meter_id", "tm").distinct()
    lo, hi = asked.agg(F.min(F.unix_micros("tm")), F.max(F.unix_micros("tm"))).first()
    if lo is None:
        start = end = datetime(1970, 1, 1, tzinfo=UTC)
    else:
        start, end = (datetime.fromtimestamp(x / 1e6, UTC) for x in (lo, hi))
    near = range_filter(readings, start - max_age, end + timedelta(seconds=1)).join(
        asked.select("meter_id").distinct(), "meter_id", "left_semi")
    known = representatives_by_day(near, cols).select(
        "meter_id", "_day", "tm", F.lit(0).alias("_asks"), F.struct("tm", *cols).alias("reading"))
    asks = asked.select("meter_id", F.date_trunc("DAY", "tm").alias("_day"), "tm", F.lit(1).alias("_asks"),
                        F.lit(None).cast(known.schema["reading"].dataType).alias("reading"))
    found = last_known(known.unionByName(asks), ["reading"], ["tm", "_asks"]).filter("_asks = 1")
    age = F.unix_micros("tm") - F.unix_micros("known_reading.tm")
    young = age < F.lit(int(max_age.total_seconds() * 1_000_000))
    return found.select("meter_id", "tm", F.when(young, F.col("known_reading")).alias("reading"))

"""Dashboard reports: usage per meter and calendar period.

Each report is a pruned, range-filtered scan, one first/last aggregate on
``(meter_id, period)``, and a left join from the dense ``meter x period``
grid. The range bounds are UTC literals, so the scan only reads the row
groups of the periods shown.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.periods import (
    bucket, bucket_literal, current_bucket, period_starts, range_filter, utc_bounds,
)
from wattline.functions.registers import (
    dec, export_usage, import_usage, signed_delta,
)
from wattline.operators.grid import attach, meter_keys, period_grid
from wattline.operators.summaries import first_last

USAGE_REGISTERS = ("p1", "p2", "n1", "n2")


def period_usage(readings: DataFrame, starts: list[datetime], unit: str,
                 tz: str | None, cols=USAGE_REGISTERS) -> DataFrame:
    """First/last per ``(meter_id, time)`` for the listed buckets only."""
    lo, hi = utc_bounds(starts[0], starts[-1], unit, tz)
    rows = (range_filter(readings, lo, hi)
            .withColumn("time", bucket("tm", unit, tz)))
    return first_last(rows, ["meter_id", "time"], cols)


def usage_grid(readings: DataFrame, meters: DataFrame | None,
               starts: list[datetime], unit: str, tz: str | None,
               cols=USAGE_REGISTERS) -> DataFrame:
    """Dense ``meter x period`` rows with first/last values, NULL where empty."""
    measures = period_usage(readings, starts, unit, tz, cols)
    grid = period_grid(meter_keys(readings, meters), starts, tz)
    return attach(grid, measures, ["meter_id", "time"])


def bucket_bounds(readings: DataFrame, meters: DataFrame | None, starts: list[datetime],
                  unit: str, tz: str | None) -> DataFrame:
    """Earliest and latest reading time per meter and bucket for the listed
    buckets; empty buckets stay, with NULL bounds. The range join of a
    bucket table against readings becomes a computed bucket key."""
    lo, hi = utc_bounds(starts[0], starts[-1], unit, tz)
    rows = range_filter(readings, lo, hi).withColumn("time", bucket("tm", unit, tz))
    bounds = rows.groupBy("meter_id", "time").agg(F.min("tm").alias("min_tm"),
                                                  F.max("tm").alias("max_tm"))
    grid = period_grid(meter_keys(readings, meters), starts, tz)
    return attach(grid, bounds, ["meter_id", "time"])


def months_of_year(as_of: datetime, tz: str | None) -> list[datetime]:
    """The twelve month starts of the (local) year holding ``as_of``."""
    here = current_bucket(as_of, "month", tz)
    return period_starts(as_of, "month", tz, back=here.month - 1, ahead=12 - here.month)


def year_by_month(readings: DataFrame, meters: DataFrame | None,
                  as_of: datetime, tz: str | None,
                  starts: list[datetime] | None = None) -> DataFrame:
    """Twelve months of this year per meter: first and last ``net``, their
    difference, and per-register usage with export positive. Registers are
    zero-filled; the net columns stay NULL in empty months."""
    starts = starts or months_of_year(as_of, tz)
    g = usage_grid(readings, meters, starts, "month", tz, ("net", *USAGE_REGISTERS))
    return g.select(
        "meter_id", "time",
        F.col("first_net").alias("min_net"), F.col("last_net").alias("max_net"),
        dec(F.col("last_net") - F.col("first_net")).alias("total"),
        *[signed_delta(r, 1, True).alias(r) for r in USAGE_REGISTERS])


def two_years_by_month(readings: DataFrame, meters: DataFrame | None,
                       as_of: datetime, tz: str | None) -> DataFrame:
    """``year_by_month`` from January of last year through this month."""
    here = current_bucket(as_of, "month", tz)
    starts = period_starts(as_of, "month", tz, back=12 + here.month - 1, ahead=0)
    return year_by_month(readings, meters, as_of, tz, starts)


def year_by_month_signed(readings: DataFrame, meters: DataFrame | None,
                         as_of: datetime, tz: str | None) -> DataFrame:
    """Twelve months of this year per meter, export negative, zero-filled."""
    g = usage_grid(readings, meters, months_of_year(as_of, tz), "month", tz)
    return g.select("meter_id", "time",
                    *[signed_delta(r, 1 if r.startswith("p") else -1, True).alias(r)
                      for r in USAGE_REGISTERS])


def last_n_days(readings: DataFrame, meters: DataFrame | None,
                as_of: datetime, tz: str | None, n: int = 14) -> DataFrame:
    """Today and the ``n - 1`` days before per meter, export negative,
    zero-filled, with ``pos = p1 + p2`` and ``neg = n1 + n2``."""
    starts = period_starts(as_of, "day", tz, back=n - 1, ahead=0)
    g = usage_grid(readings, meters, starts, "day", tz)
    out = g.select("meter_id", "time",
                   *[signed_delta(r, 1 if r.startswith("p") else -1, True).alias(r)
                     for r in USAGE_REGISTERS])
    return (out.withColumn("pos", dec(F.col("p1") + F.col("p2")))
               .withColumn("neg", dec(F.col("n1") + F.col("n2"))))


def current_period_usage(readings: DataFrame, meters: DataFrame | None,
                         as_of: datetime, unit: str, tz: str | None) -> DataFrame:
    """Live usage in the day or month holding ``as_of``, one row per meter:
    ``from_net`` (import) and ``to_net`` (export, negative); zeros for a
    meter that sent nothing. Readings after ``as_of`` inside the period count."""
    start = current_bucket(as_of, unit, tz)
    g = usage_grid(readings, meters, [start], unit, tz)
    return g.select("meter_id", "time",
                    import_usage(True).alias("from_net"),
                    export_usage(-1, True).alias("to_net"))


def hybrid(summary: DataFrame, readings: DataFrame, meters: DataFrame | None,
           as_of: datetime, unit: str, tz: str | None, back: int,
           bucket_col: str | None = None) -> DataFrame:
    """Closed periods from a stored summary plus the open period computed
    live from raw readings, as ``time, from_net, to_net`` (export negative).

    History has no grid: periods without a stored row are absent. The live
    period always has a row per meter."""
    bucket_col = bucket_col or unit
    here = current_bucket(as_of, unit, tz)
    first = period_starts(as_of, unit, tz, back=back, ahead=0)[0]
    hist = (summary
            .filter((F.col(bucket_col) >= bucket_literal(first, tz))
                    & (F.col(bucket_col) < bucket_literal(here, tz)))
            .select("meter_id", F.col(bucket_col).alias("time"),
                    import_usage(True).alias("from_net"),
                    export_usage(-1, True).alias("to_net")))
    live = current_period_usage(readings, meters, as_of, unit, tz)
    return hist.unionByName(live)

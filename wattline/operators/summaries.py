"""First/last summaries per meter and calendar bucket.

One pass, one shuffle: rows are grouped on ``(meter_id, bucket)`` and each
group keeps the register values of its earliest and latest reading. The
aggregate is partial on the map side, so only one small row per group and
input split crosses the network however many readings a meter sends. Group
size is bounded by a meter's cadence within one day or month, never by the
table, so a meter holding a large share of all rows does not make one task
hold its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.periods import bucket
from wattline.functions.registers import (
    SUMMARY_REGISTERS, delta, dec, first_last_aggs, unpack_first_last,
)

BUCKET_COLUMN = {"day": "day", "month": "month", "hour": "hour", "year": "year"}


def first_last(df: DataFrame, by: list[str], cols=SUMMARY_REGISTERS) -> DataFrame:
    """Per group of the ``by`` columns, ``first_x`` and ``last_x`` of each
    column: its value at the earliest and latest reading by ``tm``. A NULL
    in that reading stays NULL. Rows with NULL ``tm`` must be removed first."""
    aggs = first_last_aggs(cols, dict(df.dtypes))
    return df.groupBy(*by).agg(*aggs).select(*by, *unpack_first_last(cols))


def summarize(readings: DataFrame, unit: str = "day", tz: str | None = None,
              cols=SUMMARY_REGISTERS, keys=("meter_id",)) -> DataFrame:
    """Daily or monthly summary: one row per key and bucket with readings.

    ``unit`` is ``"day"`` or ``"month"``. With ``tz=None`` buckets are UTC
    and the bucket column is an instant; otherwise it is local wall time.
    """
    name = BUCKET_COLUMN[unit]
    rows = readings.filter(F.col("tm").isNotNull()).withColumn(name, bucket("tm", unit, tz))
    return first_last(rows, [*keys, name], cols)


def roll_up(summary: DataFrame, from_col: str = "day", to_unit: str = "month",
            cols=SUMMARY_REGISTERS, keys=("meter_id",)) -> DataFrame:
    """Roll a finer summary up to a coarser one in the same zone: the first
    of the earliest bucket and the last of the latest bucket."""
    to_col = BUCKET_COLUMN[to_unit]
    is_ntz = dict(summary.dtypes)[from_col] == "timestamp_ntz"
    coarse = F.date_trunc(to_unit.upper(), F.col(from_col))
    if is_ntz:
        coarse = coarse.cast("timestamp_ntz")
    first = F.struct(F.struct(*[F.col(f"first_{c}").alias(c) for c in cols]).alias("v"))
    last = F.struct(F.struct(*[F.col(f"last_{c}").alias(c) for c in cols]).alias("v"))
    out = (summary.withColumn(to_col, coarse)
           .groupBy(*keys, to_col)
           .agg(F.min_by(first, F.col(from_col)).alias("_first"),
                F.max_by(last, F.col(from_col)).alias("_last")))
    return out.select(*keys, to_col, *unpack_first_last(cols))


def balance(summary: DataFrame, bucket_col: str = "day", keys=("meter_id",)) -> DataFrame:
    """Usage per register within each bucket plus import, export and net
    change. Export is positive and NULLs propagate (no zero-filling)."""
    regs = ("p1", "p2", "n1", "n2")
    nets = {f"net_{r}": delta(r) for r in regs}
    out = summary.select(
        *keys, bucket_col,
        *[F.col(f"{e}_{r}") for r in regs for e in ("first", "last")],
        *[v.alias(k) for k, v in nets.items()])
    out = out.withColumn("net_import", dec(F.col("net_p1") + F.col("net_p2")))
    out = out.withColumn("net_export", dec(F.col("net_n1") + F.col("net_n2")))
    return out.withColumn("net_change", dec(F.col("net_import") - F.col("net_export")))


def daily_balance(readings: DataFrame, tz: str | None = None) -> DataFrame:
    """Per meter and day: first/last of p1, p2, n1, n2 and the day's usage."""
    return balance(summarize(readings, "day", tz, cols=("p1", "p2", "n1", "n2")))

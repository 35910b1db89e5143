"""Named summary queries over the stored readings.

Each query reads the tables below ``root`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.periods import bucket, current_bucket, range_filter, shift_wall, utc_bounds
from wattline.functions.registers import (
    SUMMARY_REGISTERS, dec, delta, import_usage,
)
from wattline.operators.summaries import balance, first_last, summarize
from wattline.plans.params import AS_OF, TZ
from wattline.sources.tables import readings


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last register values per meter and UTC day."""
    return summarize(readings(spark, root), "day", None)


def daily_summary_local(spark: SparkSession, root: str) -> DataFrame:
    """First and last register values per meter and local (site) day."""
    return summarize(readings(spark, root), "day", TZ)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last register values per meter and UTC calendar month."""
    return summarize(readings(spark, root), "month", None)


def monthly_summary_local(spark: SparkSession, root: str) -> DataFrame:
    """First and last register values per meter and local calendar month."""
    return summarize(readings(spark, root), "month", TZ)


def daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and UTC day: usage per register, import, export, net change."""
    return balance(summarize(readings(spark, root), "day", None, cols=("p1", "p2", "n1", "n2")))


def daily_balance_local(spark: SparkSession, root: str) -> DataFrame:
    """``daily_balance`` on local days (23 or 25 hours at clock changes)."""
    return balance(summarize(readings(spark, root), "day", TZ, cols=("p1", "p2", "n1", "n2")))


def daily_gas_usage(spark: SparkSession, root: str) -> DataFrame:
    """Gas used per meter and local day from the cumulative gas register."""
    s = summarize(readings(spark, root), "day", TZ, cols=("gas",))
    return s.withColumn("gas_used", delta("gas"))


def fleet_usage(summary_balance: DataFrame, bucket_col: str) -> DataFrame:
    """Fleet totals per bucket from per-meter usage rows: meters reporting,
    summed import and export (NULLs skipped)."""
    return (summary_balance.groupBy(bucket_col)
            .agg(F.count(F.lit(1)).alias("meters"),
                 dec(F.sum("net_import")).alias("import_kwh"),
                 dec(F.sum("net_export")).alias("export_kwh")))


def fleet_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide import and export per local day."""
    return fleet_usage(daily_balance_local(spark, root), "day")


def fleet_monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide import and export per local month (within-month usage)."""
    s = summarize(readings(spark, root), "month", TZ, cols=("p1", "p2", "n1", "n2"))
    return fleet_usage(balance(s, "month"), "month")


def top_importers(readings_df: DataFrame, month_start, tz: str | None, n: int = 10) -> DataFrame:
    """The ``n`` meters importing most in one month, ranked from 1; ties go
    to the lower meter id. The top-k is planned as a bounded sort."""
    lo, hi = utc_bounds(month_start, month_start, "month", tz)
    rows = range_filter(readings_df, lo, hi).withColumn("month", bucket("tm", "month", tz))
    usage = first_last(rows, ["meter_id", "month"], ("p1", "p2"))
    ranked = (usage.select("meter_id", import_usage(True).alias("from_net"))
              .orderBy(F.col("from_net").desc(), F.col("meter_id").asc()).limit(n))
    # Only the n rows kept by the top-k reach this unpartitioned window.
    w = Window.orderBy(F.col("from_net").desc(), F.col("meter_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "meter_id", "from_net")


def top_importers_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten meters that imported most in the last closed local month."""
    last_closed = shift_wall(current_bucket(AS_OF, "month", TZ), "month", -1)
    return top_importers(readings(spark, root), last_closed, TZ)


def latest_days(summary: DataFrame, n: int = 10, bucket_col: str = "day") -> DataFrame:
    """The ``n`` most recent buckets per meter, ranked newest first. The
    rank filter lets Spark keep only ``n`` rows per meter before shuffling."""
    w = Window.partitionBy("meter_id").orderBy(F.col(bucket_col).desc())
    return (summary.withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= n))


def latest_summary_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent days of the UTC daily summary per meter."""
    s = summarize(readings(spark, root), "day", None, cols=("p1", "n1"))
    return latest_days(s).select("meter_id", "rn", "day", "first_p1", "last_p1",
                                 "first_n1", "last_n1")


# ---------------------------------------------------------------- SQL ----

# Readings reduced to the row representing each (meter_id, tm) key.
REPRESENTATIVE_READINGS_SQL = """
SELECT * EXCLUDE (rep_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, tm
            ORDER BY ingested_at NULLS LAST, id NULLS LAST, pwr NULLS LAST,
                     net NULLS LAST, p1 NULLS LAST, p2 NULLS LAST, n1 NULLS LAST,
                     n2 NULLS LAST, gas NULLS LAST, ts0 NULLS LAST, cs0 NULLS LAST,
                     ps0 NULLS LAST, gts NULLS LAST, wtr NULLS LAST, wts NULLS LAST,
                     uid NULLS LAST) AS rep_rank
  FROM readings WHERE tm IS NOT NULL)
WHERE rep_rank = 1
"""

UTC_DAY = "timezone('UTC', date_trunc('day', timezone('UTC', tm)))"
UTC_MONTH = "timezone('UTC', date_trunc('month', timezone('UTC', tm)))"
LOCAL_DAY = "date_trunc('day', timezone('Europe/Amsterdam', tm))"
LOCAL_MONTH = "date_trunc('month', timezone('Europe/Amsterdam', tm))"


def _first_last_sql(cols) -> str:
    return ",\n  ".join(f"arg_min_null({c}, tm) AS first_{c}, arg_max_null({c}, tm) AS last_{c}"
                        for c in cols)


def _summary_sql(bucket_expr: str, name: str, cols=SUMMARY_REGISTERS) -> str:
    return f"""
WITH rep AS ({REPRESENTATIVE_READINGS_SQL})
SELECT meter_id, {bucket_expr} AS {name},
  {_first_last_sql(cols)}
FROM rep GROUP BY ALL
"""


DAILY_SUMMARY_SQL = _summary_sql(UTC_DAY, "day")
DAILY_SUMMARY_LOCAL_SQL = _summary_sql(LOCAL_DAY, "day")
MONTHLY_SUMMARY_SQL = _summary_sql(UTC_MONTH, "month")
MONTHLY_SUMMARY_LOCAL_SQL = _summary_sql(LOCAL_MONTH, "month")


def _balance_sql(bucket_expr: str) -> str:
    return f"""
WITH s AS ({_summary_sql(bucket_expr, "day", ("p1", "p2", "n1", "n2"))}),
b AS (SELECT *, last_p1 - first_p1 AS net_p1, last_p2 - first_p2 AS net_p2,
             last_n1 - first_n1 AS net_n1, last_n2 - first_n2 AS net_n2 FROM s)
SELECT *, net_p1 + net_p2 AS net_import, net_n1 + net_n2 AS net_export,
       (net_p1 + net_p2) - (net_n1 + net_n2) AS net_change
FROM b
"""


DAILY_BALANCE_SQL = _balance_sql(UTC_DAY)
DAILY_BALANCE_LOCAL_SQL = _balance_sql(LOCAL_DAY)

DAILY_GAS_USAGE_SQL = f"""
WITH s AS ({_summary_sql(LOCAL_DAY, "day", ("gas",))})
SELECT *, last_gas - first_gas AS gas_used FROM s
"""

FLEET_DAILY_USAGE_SQL = f"""
WITH b AS ({DAILY_BALANCE_LOCAL_SQL})
SELECT day, count(*) AS meters, CAST(sum(net_import) AS DECIMAL(18,3)) AS import_kwh,
       CAST(sum(net_export) AS DECIMAL(18,3)) AS export_kwh
FROM b GROUP BY day
"""

FLEET_MONTHLY_USAGE_SQL = f"""
WITH s AS ({_summary_sql(LOCAL_MONTH, "month", ("p1", "p2", "n1", "n2"))})
SELECT month, count(*) AS meters,
  CAST(sum((last_p1 - first_p1) + (last_p2 - first_p2)) AS DECIMAL(18,3)) AS import_kwh,
  CAST(sum((last_n1 - first_n1) + (last_n2 - first_n2)) AS DECIMAL(18,3)) AS export_kwh
FROM s GROUP BY month
"""

TOP_IMPORTERS_MONTH_SQL = f"""
WITH rep AS ({REPRESENTATIVE_READINGS_SQL}),
m AS (SELECT * FROM rep
      WHERE tm >= TIMESTAMPTZ '2024-09-30 22:00:00+00' AND tm < TIMESTAMPTZ '2024-10-31 23:00:00+00'),
u AS (SELECT meter_id,
        CAST(coalesce(arg_max_null(p1, tm) - arg_min_null(p1, tm), 0)
           + coalesce(arg_max_null(p2, tm) - arg_min_null(p2, tm), 0) AS DECIMAL(18,3)) AS from_net
      FROM m GROUP BY meter_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY from_net DESC, meter_id) AS INTEGER) AS rank,
         meter_id, from_net FROM u)
WHERE rank <= 10
"""

LATEST_SUMMARY_DAYS_SQL = f"""
WITH s AS ({_summary_sql(UTC_DAY, "day", ("p1", "n1"))})
SELECT meter_id, rn, day, first_p1, last_p1, first_n1, last_n1 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY day DESC) AS INTEGER) AS rn
  FROM s)
WHERE rn <= 10
"""


# ------------------------------------------------------ load profiles ----

def hourly_usage_local(spark: SparkSession, root: str) -> DataFrame:
    """Import and export per meter and local clock hour (the load profile),
    from the first and last reading of each hour; NULLs propagate. Usage
    between two hours' readings is counted in neither, as for days."""
    s = summarize(readings(spark, root), "hour", TZ, cols=("p1", "p2", "n1", "n2"))
    s = s.withColumnRenamed("hour", "time")
    return s.select("meter_id", "time",
                    import_usage(False).alias("import_kwh"),
                    dec(delta("n1") + delta("n2")).alias("export_kwh"))


def daily_peak_power(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest instantaneous power per meter and UTC day, with the
    earliest time the peak was seen (one partial aggregate)."""
    r = readings(spark, root).filter(F.col("tm").isNotNull() & F.col("pwr").isNotNull())
    peak = F.struct(F.col("pwr").alias("p"), (-F.unix_micros("tm")).alias("t"), F.col("tm"))
    return (r.groupBy("meter_id", F.date_trunc("DAY", "tm").alias("day"))
            .agg(F.max(peak).alias("_peak"), F.min("pwr").alias("min_pwr"))
            .select("meter_id", "day", F.col("_peak.p").alias("max_pwr"),
                    F.col("_peak.tm").alias("max_pwr_at"), "min_pwr"))


HOURLY_USAGE_LOCAL_SQL = f"""
WITH s AS ({_summary_sql("date_trunc('hour', timezone('Europe/Amsterdam', tm))", "time",
                         ("p1", "p2", "n1", "n2"))})
SELECT meter_id, time,
  CAST((last_p1 - first_p1) + (last_p2 - first_p2) AS DECIMAL(18,3)) AS import_kwh,
  CAST((last_n1 - first_n1) + (last_n2 - first_n2) AS DECIMAL(18,3)) AS export_kwh
FROM s
"""

DAILY_PEAK_POWER_SQL = """
SELECT meter_id, timezone('UTC', date_trunc('day', timezone('UTC', tm))) AS day,
  max(pwr) AS max_pwr, arg_min(tm, struct_pack(p := -pwr, t := tm)) AS max_pwr_at,
  min(pwr) AS min_pwr
FROM readings WHERE tm IS NOT NULL AND pwr IS NOT NULL GROUP BY ALL
"""

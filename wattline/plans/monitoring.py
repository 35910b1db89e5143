"""Named monitoring queries: data quality, completeness, sizes and power.

These answer operational questions about the stored readings (is a meter
silent, are rows late, are keys repeated, how big is each table) and the
power panels of the dashboard.
"""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.periods import range_filter
from wattline.operators import sequences
from wattline.operators.grid import meter_keys
from wattline.plans.params import AS_OF, POWER_INTERVAL, POWER_RANGE
from wattline.sources.tables import TABLE_NAMES, meters, read_table, readings

HOUR_MICROS = 3_600_000_000


def _whole_hours(start, end):
    """Floor of the hours from ``start`` to ``end`` (negative when earlier)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return ((diff - F.pmod(diff, F.lit(HOUR_MICROS))) / F.lit(HOUR_MICROS)).cast("bigint")


def average_power_of(df: DataFrame, start, end, interval: str) -> DataFrame:
    """Plain mean of ``pwr`` per meter and epoch-aligned interval for rows with
    ``start <= tm <= end``; not time-weighted and not gap-filled."""
    rows = df.filter((F.col("tm") >= F.lit(start)) & (F.col("tm") <= F.lit(end)))
    return (rows.groupBy("meter_id", F.window("tm", interval).start.alias("time"))
            .agg(F.avg("pwr").alias("value")))


def average_power(spark: SparkSession, root: str) -> DataFrame:
    """Mean power per meter and 15-minute interval over the dashboard range."""
    return average_power_of(readings(spark, root), *POWER_RANGE, POWER_INTERVAL)


def approx_power_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of power per meter and UTC month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate is partial on the map side like a sum. Accuracy 1000 bounds the
    rank error by n/1000, well inside one percent of n, while keeping each
    group's sketch small when there are millions of meter-months."""
    r = readings(spark, root).filter(F.col("tm").isNotNull() & F.col("pwr").isNotNull())
    q = F.percentile_approx("pwr", [0.5, 0.95], 1000)
    return (r.groupBy("meter_id", F.date_trunc("MONTH", "tm").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("meter_id", "month", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def approx_reporting_meters_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting meters per UTC day (HyperLogLog++, 1%
    relative standard deviation): constant memory per day at any fleet size."""
    r = readings(spark, root).filter(F.col("tm").isNotNull())
    return (r.groupBy(F.date_trunc("DAY", "tm").alias("day"))
            .agg(F.approx_count_distinct("meter_id", 0.01).cast("double").alias("meters_estimate")))


def reading_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct device times and first/last time per meter and UTC day.

    One shuffle on ``(meter_id, day)`` serves both the per-time and the
    per-day aggregate, instead of the two a distinct count would plan."""
    rows = (df.filter(F.col("tm").isNotNull())
            .select("meter_id", "tm", F.date_trunc("DAY", "tm").alias("day"))
            .repartition("meter_id", "day"))
    per_tm = rows.groupBy("meter_id", "day", "tm").agg(F.count(F.lit(1)).alias("_n"))
    return per_tm.groupBy("meter_id", "day").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_times"),
        F.min("tm").alias("first_tm"), F.max("tm").alias("last_tm"))


def daily_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Completeness per meter and UTC day."""
    return reading_counts(readings(spark, root))


def duplicate_keys(df: DataFrame, on=("meter_id", "tm")) -> DataFrame:
    """Keys stored more than once, with their number of copies."""
    return (df.groupBy(*on).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def duplicate_reading_keys(spark: SparkSession, root: str) -> DataFrame:
    """Meter and time pairs stored more than once in readings."""
    return duplicate_keys(readings(spark, root))


def recent_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading from seven days before the reporting moment onwards."""
    return range_filter(readings(spark, root), AS_OF - timedelta(days=7), None)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every stored table."""
    out = None
    for name in TABLE_NAMES:
        c = (read_table(spark, root, name).groupBy()
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows"))
        out = c if out is None else out.unionByName(c)
    return out


def meter_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading per meter and the hours it has been silent since."""
    r = readings(spark, root)
    last = r.groupBy("meter_id").agg(F.max("tm").alias("last_tm"),
                                     F.max("ingested_at").alias("last_ingested_at"))
    out = meter_keys(r, meters(spark, root)).join(last, "meter_id", "left")
    return out.withColumn("hours_silent", _whole_hours(F.col("last_tm"), F.lit(AS_OF)))


def late_arrivals(df: DataFrame, grace_hours: int = 1) -> DataFrame:
    """Rows stored more than ``grace_hours`` after the end of their UTC day,
    counted per meter and day, with the latest arrival and largest delay."""
    day = F.date_trunc("DAY", "tm")
    late = df.filter(F.col("tm").isNotNull()
                     & (F.col("ingested_at") > day + F.expr(f"INTERVAL {24 + grace_hours} HOURS")))
    return (late.groupBy("meter_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("ingested_at").alias("last_ingested_at"),
                 F.max(_whole_hours(F.col("tm"), F.col("ingested_at"))).alias("max_delay_hours")))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Summary days that late readings touched after the refresh closed them."""
    return late_arrivals(readings(spark, root))


def key_candidates(df: DataFrame, candidates: list[list[str]]) -> DataFrame:
    """Could each column list be a primary key? NULL rows, repeated values.

    All candidates share one scan: ``groupingSets`` expands each row once per
    candidate before a single partial aggregate and shuffle. Every candidate
    gets a row, also when the table is empty."""
    cols = sorted({c for cand in candidates for c in cand})

    def grouping_id_of(cand: list[str]) -> int:
        # grouping_id() sets one bit for every column a grouping set leaves out.
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in cand)

    counted = df.groupingSets([[F.col(c) for c in cand] for cand in candidates], *cols).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id(*cols).alias("_gid"))
    name, has_null = None, None
    for cand in candidates:
        hit = F.col("_gid") == grouping_id_of(cand)
        label = ",".join(cand)
        nulls = reduce(operator.or_, [F.col(c).isNull() for c in cand])
        name = F.when(hit, label) if name is None else name.when(hit, label)
        has_null = F.when(hit, nulls) if has_null is None else has_null.when(hit, nulls)
    per_value = counted.select(name.alias("candidate"), has_null.alias("_null"), "_n")
    found = per_value.groupBy("candidate").agg(
        F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_rows"),
        F.count(F.when(~F.col("_null") & (F.col("_n") > 1), 1)).alias("duplicate_values"))
    listed = df.sparkSession.createDataFrame([(",".join(c),) for c in candidates], "candidate string")
    out = listed.join(found, "candidate", "left").select(
        "candidate", F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce("duplicate_values", F.lit(0)).cast("bigint").alias("duplicate_values"))
    return out.withColumn("is_key", (F.col("null_rows") == 0) & (F.col("duplicate_values") == 0))


def validate_reading_key(spark: SparkSession, root: str) -> DataFrame:
    """Key check of the candidate columns of the readings table."""
    return key_candidates(readings(spark, root),
                          [["tm"], ["meter_id", "tm"], ["id"], ["uid"]])


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than an hour between consecutive readings of a meter."""
    return sequences.reading_gaps(readings(spark, root), 3600)


def register_drops(spark: SparkSession, root: str) -> DataFrame:
    """Counter resets: a register lower than at the meter's previous reading."""
    return sequences.register_drops(readings(spark, root))


def newest_readings_per_meter(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest stored readings of each meter."""
    return sequences.newest_rows(readings(spark, root), 10).select(
        "meter_id", F.col("rn").cast("int").alias("rn"), "tm", "net", "pwr", "p1", "p2",
        "n1", "n2", "id", "ingested_at")


def boundary_readings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Readings at each UTC month's earliest and latest time per meter, every
    matching pair kept."""
    return sequences.boundary_rows(readings(spark, root), "month", ("net", "p1")).select(
        "meter_id", "month", "min_tm", "max_tm", "first_net", "last_net", "first_p1", "last_p1")


# ---------------------------------------------------------------- SQL ----

AVERAGE_POWER_SQL = """
SELECT meter_id,
  timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', tm), TIMESTAMP '1970-01-01')) AS time,
  avg(pwr) AS value
FROM readings
WHERE tm BETWEEN TIMESTAMPTZ '2024-11-01 00:00:00+00' AND TIMESTAMPTZ '2024-11-15 12:00:00+00'
GROUP BY ALL
"""

DAILY_READING_COUNTS_SQL = """
SELECT meter_id, timezone('UTC', date_trunc('day', timezone('UTC', tm))) AS day,
  count(*) AS rows, count(DISTINCT tm) AS distinct_times, min(tm) AS first_tm, max(tm) AS last_tm
FROM readings WHERE tm IS NOT NULL GROUP BY ALL
"""

DUPLICATE_READING_KEYS_SQL = """
SELECT meter_id, tm, count(*) AS copies FROM readings GROUP BY ALL HAVING count(*) > 1
"""

RECENT_READINGS_SQL = """
SELECT * FROM readings WHERE tm >= TIMESTAMPTZ '2024-11-08 12:00:00+00'
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'meters' AS table_name, count(*) AS rows FROM meters
UNION ALL SELECT 'readings', count(*) FROM readings
UNION ALL SELECT 'replica_readings', count(*) FROM replica_readings
UNION ALL SELECT 'payloads', count(*) FROM payloads
UNION ALL SELECT 'status_events', count(*) FROM status_events
UNION ALL SELECT 'interval_energy', count(*) FROM interval_energy
"""

METER_LAST_SEEN_SQL = """
WITH keys AS (SELECT meter_id FROM meters UNION SELECT meter_id FROM readings),
l AS (SELECT meter_id, max(tm) AS last_tm, max(ingested_at) AS last_ingested_at
      FROM readings GROUP BY meter_id)
SELECT keys.meter_id, last_tm, last_ingested_at,
  CAST(floor(epoch_us(TIMESTAMPTZ '2024-11-15 12:00:00+00' - last_tm) / 3600000000.0) AS BIGINT)
    AS hours_silent
FROM keys LEFT JOIN l USING (meter_id)
"""

LATE_ARRIVALS_BY_DAY_SQL = """
WITH r AS (SELECT *, timezone('UTC', date_trunc('day', timezone('UTC', tm))) AS day
           FROM readings WHERE tm IS NOT NULL)
SELECT meter_id, day, count(*) AS late_rows, max(ingested_at) AS last_ingested_at,
  max(CAST(floor(epoch_us(ingested_at - tm) / 3600000000.0) AS BIGINT)) AS max_delay_hours
FROM r WHERE ingested_at > day + INTERVAL 25 HOUR GROUP BY ALL
"""

VALIDATE_READING_KEY_SQL = """
SELECT 'tm' AS candidate,
  (SELECT count(*) FROM readings WHERE tm IS NULL) AS null_rows,
  (SELECT count(*) FROM (SELECT tm FROM readings WHERE tm IS NOT NULL GROUP BY tm HAVING count(*) > 1))
    AS duplicate_values
UNION ALL SELECT 'meter_id,tm',
  (SELECT count(*) FROM readings WHERE meter_id IS NULL OR tm IS NULL),
  (SELECT count(*) FROM (SELECT meter_id, tm FROM readings WHERE meter_id IS NOT NULL AND tm IS NOT NULL
                         GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'id',
  (SELECT count(*) FROM readings WHERE id IS NULL),
  (SELECT count(*) FROM (SELECT id FROM readings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'uid',
  (SELECT count(*) FROM readings WHERE uid IS NULL),
  (SELECT count(*) FROM (SELECT uid FROM readings WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) > 1))
"""
VALIDATE_READING_KEY_SQL = f"""
SELECT *, null_rows = 0 AND duplicate_values = 0 AS is_key FROM ({VALIDATE_READING_KEY_SQL})
"""

READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT meter_id, tm FROM readings WHERE tm IS NOT NULL),
s AS (SELECT meter_id, lag(tm) OVER (PARTITION BY meter_id ORDER BY tm) AS gap_start, tm AS gap_end FROM d)
SELECT meter_id, gap_start, gap_end,
  CAST(floor(epoch_us(gap_end - gap_start) / 1000000.0) AS BIGINT) AS gap_seconds
FROM s WHERE epoch_us(gap_end - gap_start) > 3600000000
"""

NEWEST_READINGS_PER_METER_SQL = """
SELECT meter_id, rn, tm, net, pwr, p1, p2, n1, n2, id, ingested_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY meter_id
      ORDER BY tm DESC NULLS FIRST, ingested_at DESC NULLS LAST, id DESC NULLS LAST,
               pwr ASC NULLS LAST, net ASC NULLS LAST, p1 ASC NULLS LAST, p2 ASC NULLS LAST,
               n1 ASC NULLS LAST, n2 ASC NULLS LAST) AS INTEGER) AS rn
  FROM readings)
WHERE rn <= 10
"""

BOUNDARY_READINGS_BY_MONTH_SQL = """
WITH r AS (SELECT *, timezone('UTC', date_trunc('month', timezone('UTC', tm))) AS month
           FROM readings WHERE tm IS NOT NULL),
b AS (SELECT meter_id, month, min(tm) AS min_tm, max(tm) AS max_tm FROM r GROUP BY ALL)
SELECT b.meter_id, b.month, b.min_tm, b.max_tm, f.net AS first_net, l.net AS last_net,
       f.p1 AS first_p1, l.p1 AS last_p1
FROM b JOIN r f ON f.meter_id = b.meter_id AND f.tm = b.min_tm
       JOIN r l ON l.meter_id = b.meter_id AND l.tm = b.max_tm
"""


def _drops_sql() -> str:
    from wattline.plans.summaries import REPRESENTATIVE_READINGS_SQL
    regs = ("p1", "p2", "n1", "n2", "gas")
    lags = ", ".join(f"{r}, lag({r}) OVER w AS prev_{r}" for r in regs)
    union = "\nUNION ALL ".join(
        f"SELECT meter_id, tm, '{r}' AS register, prev_tm, prev_{r} AS prev_value, {r} AS value FROM s"
        for r in regs)
    return f"""
WITH rep AS ({REPRESENTATIVE_READINGS_SQL}),
s AS (SELECT meter_id, tm, lag(tm) OVER w AS prev_tm, {lags}
      FROM rep WINDOW w AS (PARTITION BY meter_id ORDER BY tm)),
u AS ({union})
SELECT * FROM u WHERE value < prev_value
"""


REGISTER_DROPS_SQL = _drops_sql()

"""Statements and checks for billing: usage that counts every kWh once, and
the supplier's energy held against the meters' own registers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.periods import bucket
from wattline.functions.registers import dec
from wattline.operators.asof import last_known, readings_at, representatives_by_day
from wattline.plans.params import TZ
from wattline.sources.tables import interval_energy, readings

REGISTERS = ("p1", "p2", "n1", "n2")
#: A register is known at an instant if the latest reading is younger than this.
MAX_AGE = timedelta(hours=24)


def _restarted(x: str) -> Column:
    return F.col(x) < F.col(f"known_{x}")


def _step(x: str) -> Column:
    """Energy since the register's value before; a register that fell started again at zero."""
    return F.when(_restarted(x), F.col(x)).otherwise(F.col(x) - F.col(f"known_{x}"))


def monthly_statement(readings: DataFrame, tz: str) -> DataFrame:
    """Per meter and local month with readings: import, export, counter
    restarts and the closing registers.

    Every rise of a register since its value before belongs to the month of
    the later reading, so nothing between two months is lost, and a meter
    swap costs nothing. NULLs are passed over."""
    rows = last_known(representatives_by_day(readings, list(REGISTERS)), list(REGISTERS), current=False)
    total = lambda a, b: dec(F.sum(F.coalesce(_step(a), F.lit(0)) + F.coalesce(_step(b), F.lit(0))))
    months = rows.groupBy("meter_id", bucket("tm", "month", tz).alias("month")).agg(
        total("p1", "p2").alias("import_kwh"), total("n1", "n2").alias("export_kwh"),
        sum(F.count_if(_restarted(x)) for x in REGISTERS).alias("restarts"),
        *[F.max_by(x, F.when(F.col(x).isNotNull(), F.col("tm"))).alias(x) for x in REGISTERS])
    so_far = Window.partitionBy("meter_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("meter_id", "month", "import_kwh", "export_kwh", "restarts",
                         *[F.last(x, ignorenulls=True).over(so_far).alias(f"closing_{x}") for x in REGISTERS])


def reconcile(hours: DataFrame, readings: DataFrame, max_age: timedelta = MAX_AGE) -> DataFrame:
    """Per meter and UTC month: the supplier's hourly energy and what the
    meter's registers say about the same hours.

    An hour delivered with different amounts is disputed. Others are compared
    if both amounts are there and the registers are known at both ends."""
    state = F.struct("kwh_import", "kwh_export")
    hours = hours.groupBy("meter_id", "tm").agg(F.min(state).alias("low"), F.max(state).alias("high"))
    hours = hours.select("meter_id", "tm", (~F.col("low").eqNullSafe(F.col("high"))).alias("disputed"), "low.*")
    usable = ~F.col("disputed") & F.col("kwh_import").isNotNull() & F.col("kwh_export").isNotNull()
    end = F.col("tm") + F.expr("INTERVAL 1 HOUR")
    ends = hours.filter(usable).select("meter_id", F.explode(F.array("tm", end)).alias("tm"))
    known = readings_at(ends, readings, list(REGISTERS), max_age).filter(F.col("reading").isNotNull())
    known = known.select("meter_id", F.explode(F.array(
        F.struct(F.col("tm").alias("tm"), F.lit(0).alias("side")),
        F.struct((F.col("tm") - F.expr("INTERVAL 1 HOUR")).alias("tm"), F.lit(1).alias("side")))).alias("of"), "reading")
    both = known.groupBy("meter_id", "of.tm").agg(
        F.max(F.when(F.col("of.side") == 0, F.col("reading"))).alias("a"),
        F.max(F.when(F.col("of.side") == 1, F.col("reading"))).alias("b")).filter("a is not null and b is not null")
    rise = lambda x: F.coalesce(F.col(f"b.{x}") - F.col(f"a.{x}"), F.lit(0))
    checked = hours.join(both, ["meter_id", "tm"], "left").withColumn("compared", usable & F.col("a").isNotNull())
    over = lambda amount: dec(F.sum(F.when(F.col("compared"), amount)))
    return checked.groupBy("meter_id", F.date_trunc("MONTH", "tm").alias("month")).agg(
        F.count("*").alias("hours"), F.count_if("disputed").alias("disputed"), F.count_if("compared").alias("compared"),
        over(F.col("kwh_import")).alias("supplier_import"), over(rise("p1") + rise("p2")).alias("metered_import"),
        over(F.col("kwh_export")).alias("supplier_export"), over(rise("n1") + rise("n2")).alias("metered_export"))


def monthly_meter_statement(spark: SparkSession, root: str) -> DataFrame:
    return monthly_statement(readings(spark, root), TZ)


def reconcile_supplier_energy(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(interval_energy(spark, root), readings(spark, root))


_ONE_ROW_PER_TIME = """
one AS (
  SELECT meter_id, tm, p1, p2, n1, n2 FROM readings WHERE tm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meter_id, tm ORDER BY ingested_at, id NULLS LAST, pwr NULLS LAST,
    net NULLS LAST, p1 NULLS LAST, p2 NULLS LAST, n1 NULLS LAST, n2 NULLS LAST, gas NULLS LAST) = 1
)"""

MONTHLY_METER_STATEMENT_SQL = f"""
WITH {_ONE_ROW_PER_TIME},
long AS (UNPIVOT one ON p1, p2, n1, n2 INTO NAME register VALUE amount),
steps AS (
  SELECT meter_id, tm, register, amount, lag(amount) OVER (PARTITION BY meter_id, register ORDER BY tm) AS before FROM long
),
sums AS (
  SELECT meter_id, date_trunc('month', timezone('{TZ}', tm::TIMESTAMPTZ))::TIMESTAMP AS month,
    sum(CASE WHEN amount < before THEN amount ELSE amount - before END) FILTER (register IN ('p1', 'p2')) AS import_kwh,
    sum(CASE WHEN amount < before THEN amount ELSE amount - before END) FILTER (register IN ('n1', 'n2')) AS export_kwh,
    count(*) FILTER (amount < before) AS restarts
  FROM steps GROUP BY ALL
),
months AS (
  SELECT meter_id, date_trunc('month', timezone('{TZ}', tm::TIMESTAMPTZ))::TIMESTAMP AS month,
    arg_max(p1, tm) AS p1, arg_max(p2, tm) AS p2, arg_max(n1, tm) AS n1, arg_max(n2, tm) AS n2
  FROM one GROUP BY ALL
)
SELECT meter_id, month, coalesce(import_kwh, 0)::DECIMAL(18,3) AS import_kwh,
  coalesce(export_kwh, 0)::DECIMAL(18,3) AS export_kwh, coalesce(restarts, 0) AS restarts,
  last_value(p1 IGNORE NULLS) OVER w AS closing_p1, last_value(p2 IGNORE NULLS) OVER w AS closing_p2,
  last_value(n1 IGNORE NULLS) OVER w AS closing_n1, last_value(n2 IGNORE NULLS) OVER w AS closing_n2
FROM months LEFT JOIN sums USING (meter_id, month)
WINDOW w AS (PARTITION BY meter_id ORDER BY month ROWS UNBOUNDED PRECEDING)
"""

RECONCILE_SUPPLIER_ENERGY_SQL = f"""
WITH {_ONE_ROW_PER_TIME},
hours AS (
  SELECT meter_id, tm, count(*) > 1 AS disputed, any_value(kwh_import) AS kwh_import, any_value(kwh_export) AS kwh_export,
    count(kwh_import) = 1 AND count(kwh_export) = 1 AS whole
  FROM (SELECT DISTINCT meter_id, tm, kwh_import, kwh_export FROM interval_energy) GROUP BY ALL
),
ends AS (
  SELECT h.*, a.tm AS a_tm, b.tm AS b_tm,
    coalesce(b.p1 - a.p1, 0) + coalesce(b.p2 - a.p2, 0) AS used, coalesce(b.n1 - a.n1, 0) + coalesce(b.n2 - a.n2, 0) AS fed
  FROM hours h
  ASOF LEFT JOIN one a ON h.meter_id = a.meter_id AND h.tm >= a.tm
  ASOF LEFT JOIN one b ON h.meter_id = b.meter_id AND h.tm + INTERVAL 1 HOUR >= b.tm
),
checked AS (
  SELECT *, coalesce(NOT disputed AND whole AND a_tm > tm - INTERVAL 24 HOURS AND b_tm > tm - INTERVAL 23 HOURS, false) AS good
  FROM ends
)
SELECT meter_id, date_trunc('month', tm) AS month, count(*) AS hours, count(*) FILTER (disputed) AS disputed,
  count(*) FILTER (good) AS compared,
  (sum(kwh_import) FILTER (good))::DECIMAL(18,3) AS supplier_import, (sum(used) FILTER (good))::DECIMAL(18,3) AS metered_import,
  (sum(kwh_export) FILTER (good))::DECIMAL(18,3) AS supplier_export, (sum(fed) FILTER (good))::DECIMAL(18,3) AS metered_export
FROM checked GROUP BY ALL
"""

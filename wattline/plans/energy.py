"""Named queries over hourly interval energy: daily net and year-to-date.

Interval amounts are energy per hour (not cumulative registers), so a day's
net is a plain sum. The year-to-date curve is a running sum per meter and
calendar year; its window partitions by ``(meter_id, year)``, at most 366
rows each, whatever the size of the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.periods import UTC
from wattline.functions.registers import dec
from wattline.plans.params import AS_OF, NET_YEARS_BACK
from wattline.sources.tables import interval_energy


def daily_net_of(energy: DataFrame, since: datetime) -> DataFrame:
    """Net energy (import minus export) per meter and UTC day from ``since``."""
    rows = energy.filter(F.col("tm") >= F.lit(since))
    day = F.to_date("tm")
    return (rows.groupBy("meter_id", day.alias("day"))
            .agg(dec(F.sum(F.col("kwh_import") - F.col("kwh_export"))).alias("net_kwh"))
            .select("meter_id", "day", F.year("day").alias("year"),
                    F.dayofyear("day").alias("doy"), "net_kwh"))


def ytd(daily: DataFrame) -> DataFrame:
    """Running net per meter and day of year, restarting every year."""
    w = (Window.partitionBy("meter_id", "year").orderBy("doy")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("meter_id", "year", "doy",
                        dec(F.sum("net_kwh").over(w)).alias("cumulative_kwh"))


def overlay(cumulative: DataFrame) -> DataFrame:
    """Year-to-date curves on the shared axis of leap year 2000."""
    axis = F.date_add(F.make_date(F.lit(2000), F.lit(1), F.lit(1)), F.col("doy") - 1)
    return cumulative.select("meter_id", F.col("year").cast("string").alias("metric"),
                             axis.cast("timestamp_ntz").alias("time"),
                             F.col("cumulative_kwh").alias("value"))


def _since() -> datetime:
    return datetime(AS_OF.year - NET_YEARS_BACK, 1, 1, tzinfo=UTC)


def daily_net(spark: SparkSession, root: str) -> DataFrame:
    """Net energy per meter and UTC day since 1 January five years back."""
    return daily_net_of(interval_energy(spark, root), _since())


def ytd_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Running year-to-date net energy per meter and day of year."""
    return ytd(daily_net(spark, root))


def year_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date curves of several years on one axis, labelled by year."""
    return overlay(ytd_cumulative(spark, root))


# ---------------------------------------------------------------- SQL ----

DAILY_NET_SQL = """
SELECT meter_id, CAST(timezone('UTC', tm) AS DATE) AS day,
  CAST(year(timezone('UTC', tm)) AS INTEGER) AS year,
  CAST(dayofyear(timezone('UTC', tm)) AS INTEGER) AS doy,
  CAST(sum(kwh_import - kwh_export) AS DECIMAL(18,3)) AS net_kwh
FROM interval_energy WHERE tm >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
GROUP BY ALL
"""

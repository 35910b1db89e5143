"""Usage panels for any reporting clock, each meter on its own site's calendar."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.periods import UTC, bucket, range_filter
from wattline.functions.registers import export_usage, import_usage
from wattline.operators.grid import meter_keys
from wattline.operators.reports import USAGE_REGISTERS
from wattline.operators.summaries import first_last, roll_up
from wattline.session import use_utc
from wattline.sources import store
from wattline.sources.tables import REG

DAYS_SHOWN = 14
PANELS_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()), T.StructField("panel", T.StringType()),
    T.StructField("meter_id", T.LongType()), T.StructField("time", T.TimestampNTZType()),
    T.StructField("from_net", REG), T.StructField("to_net", REG)])


def site_zones(meters: DataFrame) -> DataFrame:
    """``meter_id, zone`` of the meters whose ``tz`` is an IANA name."""
    # "Factory" and "localtime" stand for a zone that is not set; Java lacks the name "ROC".
    names = sorted(available_timezones() - {"Factory", "localtime"})
    zone = F.when(F.col("tz") == "ROC", "Asia/Taipei").otherwise(F.col("tz"))
    return meters.filter(F.col("tz").isin(names)).groupBy("meter_id").agg(F.min(zone).alias("zone"))


def _shown(clock: Column) -> Column:
    """The periods that the panels show at a clock's local day."""
    months = F.sequence(F.trunc(clock, "YEAR"), F.add_months(F.trunc(clock, "YEAR"), 11), F.expr("interval 1 month"))
    days = F.sequence(F.date_sub(clock, DAYS_SHOWN - 1), clock)

    def named(panel: str, starts: Column) -> Column:
        return F.transform(starts, lambda start: F.struct(F.lit(panel).alias("panel"), start.cast("timestamp_ntz").alias("time")))

    return F.concat(named("day", days), named("month", months))


def usage_panels(readings: DataFrame, meters: DataFrame, clocks: list[datetime], default_tz: str,
                 known: DataFrame | None = None) -> DataFrame:
    """Import (``from_net``) and export (``to_net``, negative) per clock and meter.

    Panel ``day`` has the local day that holds the clock and the 13 before,
    panel ``month`` the twelve months of its local year; ``time`` is the
    period's start as wall time in the meter's zone (``tz`` in ``meters``,
    ``default_tz`` if that is missing or no IANA name). Periods are whole:
    readings later than the clock count too. Empty ones give 0.

    All clocks share one scan and one aggregate by local day; months are rolled
    up from the days. ``known`` names every meter (``meter_id``), such as the
    maintained meter list; without it the readings are searched for meters.
    """
    clocks = sorted({c.astimezone(UTC) for c in clocks})
    if not clocks:
        raise ValueError("no reporting clock given")
    # No zone is a whole day away from UTC.
    near = [c + timedelta(days=d) for c in clocks for d in (-1, 1)]
    start = min(min(datetime(c.year, 1, 1, tzinfo=UTC), c - timedelta(days=DAYS_SHOWN)) for c in near) - timedelta(days=1)
    end = datetime(max(c.year for c in near) + 1, 1, 2, tzinfo=UTC)
    zones = site_zones(meters)
    zone = F.coalesce("zone", F.lit(default_tz))
    rows = range_filter(readings, start, end).join(zones, "meter_id", "left").withColumn("day", bucket("tm", "day", zone))
    days = first_last(rows, ["meter_id", "day"], USAGE_REGISTERS)
    months = roll_up(days, "day", "month", USAGE_REGISTERS)
    used = [days.withColumnRenamed("day", "time").withColumn("panel", F.lit("day")),
            months.withColumnRenamed("month", "time").withColumn("panel", F.lit("month"))]
    keys = known.select("meter_id") if known is not None else meter_keys(readings, meters)
    grid = (keys.join(zones, "meter_id", "left")
            .select("meter_id", zone.alias("zone"), F.explode(F.array(*[F.lit(c) for c in clocks])).alias("as_of"))
            .select("meter_id", "as_of", F.inline(_shown(F.to_date(bucket("as_of", "day", F.col("zone")))))))
    return (grid.join(used[0].unionByName(used[1]), ["panel", "meter_id", "time"], "left")
            .select("as_of", "panel", "meter_id", "time", import_usage(True).alias("from_net"), export_usage(-1, True).alias("to_net")))


def publish_dashboard(spark: SparkSession, readings: DataFrame, meters: DataFrame, clocks: list[datetime], path: str,
                      default_tz: str, known: DataFrame | None = None) -> DataFrame:
    """Write the panels of the given clocks to the table at ``path`` and return
    it. Publishing a clock again replaces its panels; other clocks stay."""
    use_utc(spark)
    store.finish_swap(spark, path, "as_of")
    store.swap_in(usage_panels(readings, meters, clocks, default_tz, known), path, "as_of")
    return store.read_partitioned(spark, path, PANELS_SCHEMA)

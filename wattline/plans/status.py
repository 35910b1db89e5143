"""Named queries over connection-order status events.

Status and category text is taken exactly as stored: case and spacing make
different series, and NULL is a value of its own when grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.plans.params import STATUS_RANGE
from wattline.sources.tables import status_events


def series_counts(events: DataFrame) -> DataFrame:
    """Distinct ``(status, category)`` pairs with their number of events."""
    return (events.groupBy(F.col("status_name").alias("status"), F.col("type").alias("category"))
            .agg(F.count(F.lit(1)).alias("events")))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour, status and category (count of non-NULL ids)."""
    return (events.groupBy(F.date_trunc("HOUR", "created").alias("time"),
                           F.col("status_name").alias("status"), F.col("type").alias("category"))
            .agg(F.count("id").alias("number")))


def hourly_grid(events: DataFrame, start, end) -> DataFrame:
    """Dense hour x series counts for ``start <= created <= end``.

    The series are the pairs seen in the range; the hours are generated per
    series with ``sequence`` (no cross join). Counts attach by plain
    equality, so a series with a NULL member never matches and shows 0."""
    counted = events.filter((F.col("created") >= F.lit(start)) & (F.col("created") <= F.lit(end)))
    counts = hourly_counts(counted)
    series = counted.select(F.col("status_name").alias("status"),
                            F.col("type").alias("category")).distinct()
    hours = F.sequence(F.date_trunc("HOUR", F.lit(start)), F.date_trunc("HOUR", F.lit(end)),
                       F.expr("INTERVAL 1 HOUR"))
    grid = series.select(F.explode(hours).alias("time"), "status", "category")
    cond = ((grid["time"] == counts["time"]) & (grid["status"] == counts["status"])
            & (grid["category"] == counts["category"]))
    return grid.join(counts, cond, "left").select(
        grid["time"], grid["status"], grid["category"],
        F.coalesce(counts["number"], F.lit(0)).alias("number"))


def status_series(spark: SparkSession, root: str) -> DataFrame:
    """Distinct status and category pairs among connection-order events."""
    return series_counts(status_events(spark, root))


def hourly_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC hour, status and category over the whole table."""
    return hourly_counts(status_events(spark, root))


def hourly_status_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense hour by status by category panel over the dashboard range."""
    return hourly_grid(status_events(spark, root), *STATUS_RANGE)


# ---------------------------------------------------------------- SQL ----

STATUS_SERIES_SQL = """
SELECT status_name AS status, type AS category, count(*) AS events FROM status_events GROUP BY ALL
"""

HOURLY_STATUS_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created))) AS time,
  status_name AS status, type AS category, count(id) AS number
FROM status_events GROUP BY ALL
"""

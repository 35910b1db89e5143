"""The scheduled entry point: one nightly run over a warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.plans import jobs
from wattline.plans.nights import finished_nights, ingest_nights
from wattline.sources import store
from wattline.sources.tables import PAYLOADS_SCHEMA, READINGS_SCHEMA
from wattline.sources.warehouse import Warehouse

# The late-data refresh windows of the two summaries: recompute the days
# from 740 days to 1 hour before the run, and the months from 3 months to
# 1 day before it.
DAILY_WINDOW = ((740, "days"), (1, "hours"))
MONTHLY_WINDOW = ((3, "months"), (1, "days"))


def nightly_maintenance(spark: SparkSession, wh: Warehouse, as_of: datetime,
                        tz: str | None = None) -> DataFrame:
    """Ensure both readings tables, ingest landed payloads, refresh the daily and
    monthly summaries (building them when absent), then copy new readings to
    the replica. Returns one row per step with the rows it appended, or for a
    summary the rows it then holds."""
    report = []
    for path in (wh.readings, wh.replica_readings):
        store.ensure_table(spark, path, READINGS_SCHEMA)
    report.append(("ensure_tables", 0))
    raw = spark.read.schema(PAYLOADS_SCHEMA).parquet(wh.landed_payloads)
    before = {r.day for r in finished_nights(spark, wh).collect()}
    nights = ingest_nights(spark, raw, wh).collect()
    report.append(("ingest_payloads", sum(r.appended for r in nights if r.day not in before)))
    readings = jobs.read_readings(spark, wh.readings)
    for unit, path, (start, end) in (("day", wh.daily_summary, DAILY_WINDOW),
                                     ("month", wh.monthly_summary, MONTHLY_WINDOW)):
        if store.table_exists(spark, path):
            out = jobs.refresh_summary(spark, readings, path, as_of, start, end, unit, tz)
        else:
            out = jobs.rebuild_summary(spark, readings, path, unit, tz)
        report.append((f"refresh_{unit}_summary", out.count()))
    copied = jobs.sync_missing_rows(spark, readings, wh.replica_readings)
    report.append(("sync_replica", copied.count()))
    return spark.createDataFrame(report, "step string, rows long")

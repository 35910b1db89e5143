"""Keeping the daily summary right by recomputing only the days that new readings touch.

Refreshes have fixed times, a period apart. A call handles all that are due,
usually one; after an outage several go through together, and the log says the
same as if each had run at its time. What a call decides is written first and
noted in a journal; then the summary and the log follow. A call that was
stopped goes on from there, so no change is lost or logged twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.periods import UTC, range_filter
from wattline.functions.registers import SUMMARY_REGISTERS, dec
from wattline.operators.summaries import first_last
from wattline.plans.jobs import read_summary, rebuild_summary
from wattline.session import checkpoint_root, use_utc
from wattline.sources import store
from wattline.sources.warehouse import Warehouse

JOURNAL = "run timestamp, folder string, done boolean"
LOG = ("run", "meter_id", "day", "arrivals", "change", "import_before", "import_after", "export_before", "export_after")
PAIR = ["meter_id", "day"]
VALUES = [f"{end}_{r}" for r in SUMMARY_REGISTERS for end in ("first", "last")]


def _note(spark: SparkSession, wh: Warehouse, run: datetime, folder: str | None, done: bool) -> None:
    (spark.createDataFrame([(run, folder, done)], JOURNAL).coalesce(1)
     .write.mode("append").parquet(wh.path("summary_refreshes")))


def build_summary(spark: SparkSession, readings: DataFrame, wh: Warehouse, at: datetime) -> DataFrame:
    """The first daily summary, of all readings that arrived before ``at``; refreshes count from there."""
    out = rebuild_summary(spark, range_filter(readings, None, at, "ingested_at"), wh.daily_summary, "day")
    _note(spark, wh, at, None, True)
    return out


def _usage(image: str, *registers: str) -> Column:
    first, second = (dec(F.col(f"{image}.last_{r}") - F.col(f"{image}.first_{r}")) for r in registers)
    return dec(first + second)


def decide(readings: DataFrame, stored: DataFrame, since: datetime, last: datetime, every: timedelta) -> DataFrame:
    """The log of the refreshes after ``since`` up to ``last``, with each touched
    day's new ``after`` values; ``final`` marks a day's latest row.

    ``stored`` is the summary as the refresh at ``since`` left it."""
    start, step = F.unix_micros(F.lit(since)), int(every.total_seconds() * 1_000_000)
    day = F.date_trunc("DAY", "tm")
    run = F.timestamp_micros(start + (F.floor((F.unix_micros("ingested_at") - start) / step) + 1).cast("long") * step)
    touched = (range_filter(readings, since, last, "ingested_at").filter("tm IS NOT NULL")
               .groupBy("meter_id", day.alias("day"), run.alias("run")).agg(F.count("*").alias("arrivals")).checkpoint())
    lo, hi = touched.agg(F.unix_micros(F.min("day")), F.unix_micros(F.max("day"))).first()
    if lo is not None:
        lo, hi = (datetime.fromtimestamp(x / 1e6, UTC) for x in (lo, hi))
        readings = range_filter(readings, lo, hi + timedelta(days=1))
        stored = range_filter(stored, lo, hi + timedelta(days=1), "day")
    # A day touched by several refreshes is computed as each of them saw it.
    seen = (readings.filter("tm IS NOT NULL").withColumn("day", day).join(touched, PAIR)
            .filter(F.col("ingested_at") < F.col("run")))
    after = first_last(seen, ["run", "arrivals", *PAIR]).select("run", "arrivals", *PAIR, F.struct(*VALUES).alias("after"))
    runs = Window.partitionBy(*PAIR).orderBy("run")
    rows = (after.join(stored.select(*PAIR, F.struct(*VALUES).alias("stored")), PAIR, "left")
            .withColumn("before", F.coalesce(F.lag("after").over(runs), "stored"))
            .withColumn("final", F.lead("run").over(runs).isNull()))
    change = F.when(F.col("before").isNull(), "new").when(F.col("before").eqNullSafe(F.col("after")), "same").otherwise("changed")
    return rows.withColumn("change", change).select(
        *LOG[:5], *[_usage(image, *registers).alias(f"{name}_{image}")
                    for name, registers in (("import", ("p1", "p2")), ("export", ("n1", "n2"))) for image in ("before", "after")],
        "after", "final")


def _apply(spark: SparkSession, wh: Warehouse, run: datetime, folder: str) -> None:
    """Bring summary and log to what a decision says; doing it again changes nothing."""
    decided = spark.read.parquet(folder)
    fresh = decided.filter("final").select(*PAIR, "after.*")
    days = decided.filter("change != 'same'").select("day").distinct()
    store.finish_swap(spark, wh.daily_summary, "day")
    stored = read_summary(spark, wh.daily_summary, "day", None)
    whole = stored.join(fresh, PAIR, "left_anti").unionByName(fresh).join(days, "day", "left_semi")
    store.swap_in(whole.select(*stored.columns).checkpoint(), wh.daily_summary, "day")
    log, path = decided.select(*LOG), wh.path("summary_changes")
    if store.table_exists(spark, path):
        log = log.join(spark.read.parquet(path).select("run", *PAIR), ["run", *PAIR], "left_anti").select(*LOG).checkpoint()
    log.write.mode("append").parquet(path)
    _note(spark, wh, run, folder, True)


def refresh_touched_days(spark: SparkSession, readings: DataFrame, wh: Warehouse, until: datetime | None = None,
                         every: timedelta = timedelta(days=1)) -> DataFrame:
    """Run the refreshes that are due by ``until`` (by default as many as it
    takes to cover every reading) and return the log of all refreshes so far.

    A refresh takes the readings that arrived since the one before. Each
    ``(meter_id, UTC day)`` that holds one of them is recomputed, however old,
    from all that had arrived by then. The log has one row per refresh and such
    pair: ``arrivals``, whether the stored day was ``new``, ``changed`` or the
    ``same``, and its import and export before and after. Other days keep
    their stored rows and files. One call at a time may work on a warehouse."""
    use_utc(spark)
    checkpoint_root(spark)
    # One or two rows per call: small at any number of readings.
    entries = spark.read.schema(JOURNAL).parquet(wh.path("summary_refreshes")).select(
        F.unix_micros("run").alias("run"), "folder", "done").collect()
    at = lambda micros: datetime.fromtimestamp(micros / 1e6, UTC)
    done = {e.run for e in entries if e.done}
    for e in entries:
        if e.run not in done:
            _apply(spark, wh, at(e.run), e.folder)
    since = at(max(e.run for e in entries))
    if until is None:
        newest = readings.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        until = since if newest is None else at(newest) + every
    due = max(0, (until - since) // every)
    if due:
        last, folder = since + due * every, wh.path(f"summary_decisions/{uuid.uuid4().hex}")
        decide(readings, read_summary(spark, wh.daily_summary, "day", None), since, last, every).write.parquet(folder)
        _note(spark, wh, last, folder, False)
        _apply(spark, wh, last, folder)
    path = wh.path("summary_changes")
    if not store.table_exists(spark, path):
        return decide(readings.limit(0), read_summary(spark, wh.daily_summary, "day", None), since, since, every).select(*LOG)
    return spark.read.parquet(path).select(*LOG)

"""Batch jobs that change stored tables.

Each job reads its inputs, decides everything it will write, materialises
that decision with a reliable checkpoint (so an append never reads its own
output and a retried task sees the same rows), then writes. Jobs are safe
to run again: a second run finds nothing left to do.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.periods import (
    DATE_PARTITION, UTC, bucket_literal, range_filter, shift_wall, utc_bounds, whole_buckets_inside,
)
from wattline.operators import replica
from wattline.operators.ids import derive_uid, with_dense_ids
from wattline.operators.summaries import summarize
from wattline.plans.meter_list import note_readings
from wattline.session import checkpoint_root, use_utc
from wattline.sources import store
from wattline.sources.payloads import decode_payloads
from wattline.sources.tables import READINGS_BASE_SCHEMA, READINGS_SCHEMA

BUCKET = {"day": "day", "month": "month"}
INGEST_COLUMNS = ("meter_id", "tm", "net", "pwr", "p1", "p2", "n1", "n2", "gas", "seq")


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


# ----------------------------------------------------------- tables ----

def ensure_readings_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the readings table when absent (never touch an existing one)
    and describe its columns."""
    schema = store.ensure_table(spark, path, READINGS_BASE_SCHEMA)
    return store.describe_columns(spark, schema)


def append_readings(spark: SparkSession, batch: DataFrame, path: str,
                    dry_run: bool = False) -> DataFrame:
    """Append decoded readings by column name; see :func:`store.append_by_name`."""
    return store.append_by_name(spark, batch, path, dry_run)


# ----------------------------------------------------------- ingest ----

def first_payload_per_key(good: DataFrame) -> DataFrame:
    """Among good payloads sharing ``(meter_id, tm)``, the lowest ``seq``.

    Each value is a separate ``min_by`` on the integer ``seq``, which keeps
    the aggregate hash-based and partial on the map side."""
    vals = ["net", "pwr", "p1", "p2", "n1", "n2", "gas", "received_at"]
    return (good.groupBy("meter_id", "tm")
            .agg(F.min("seq").alias("seq"), *[F.min_by(c, "seq").alias(c) for c in vals]))


def new_readings(decoded: DataFrame, existing: DataFrame) -> DataFrame:
    """Good payload keys that the readings table lacks, one row per key.

    The stored table is only probed in the time range of the batch: the
    bounds are two scalars, and the range filter reaches the scan."""
    keyed = first_payload_per_key(decoded.filter(F.col("reason").isNull()))
    return absent_from(keyed, existing)


def absent_from(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """``rows`` whose ``(meter_id, tm)`` is not in ``existing``, probing the
    stored table only within the time range of ``rows``."""
    lo, hi = rows.agg(F.min(F.unix_micros("tm")), F.max(F.unix_micros("tm"))).first()
    if lo is None:
        return rows.limit(0)
    start = datetime.fromtimestamp(lo / 1e6, UTC) - timedelta(seconds=1)
    end = datetime.fromtimestamp(hi / 1e6, UTC) + timedelta(seconds=1)
    probe = range_filter(existing, start, end).select("meter_id", "tm")
    return rows.join(probe, ["meter_id", "tm"], "left_anti")


def quarantine_rejects(spark: SparkSession, decoded: DataFrame, path: str) -> DataFrame:
    """Append rejected payloads with their reason; a payload already in the
    quarantine table is not added twice."""
    rejects = (decoded.filter(F.col("reason").isNotNull())
               .select("seq", "meter_id", "received_at", "status", "reason"))
    if store.table_exists(spark, path):
        rejects = rejects.join(spark.read.parquet(path).select("seq"), "seq", "left_anti")
    rejects = _materialise(rejects)
    rejects.write.mode("append").parquet(path)
    return rejects


def ingest_payloads(spark: SparkSession, raw: DataFrame, readings_path: str,
                    quarantine_path: str, meter_list: str | None = None) -> DataFrame:
    """Decode landed payloads, quarantine the bad ones and append one row per
    new ``(meter_id, tm)`` to the readings table (``ingested_at`` is the
    payload's arrival). Returns the appended rows with their ``seq``.

    ``meter_list`` is the path of a list of known meters to keep current. It
    learns of the new rows first, so that after a stop the next run, which
    finds the same rows, completes both."""
    decoded = _materialise(decode_payloads(raw))
    quarantine_rejects(spark, decoded, quarantine_path)
    new = _materialise(new_readings(decoded, read_readings(spark, readings_path)))
    batch = new.select(*INGEST_COLUMNS[:-1], F.col("received_at").alias("ingested_at"))
    if meter_list:
        note_readings(spark, batch, meter_list)
    store.append_by_name(spark, batch, readings_path)
    return new.select(*INGEST_COLUMNS)


# ------------------------------------------------------- compaction ----

def dedupe_readings(spark: SparkSession, readings: DataFrame, out_path: str,
                    undated_path: str) -> DataFrame:
    """Compact readings to one row per ``(meter_id, tm)`` (the representative
    row), partitioned by the UTC date of ``tm``; rows without a time are set
    aside in ``undated_path``. Both are new tables: an existing path is an
    error, never overwritten. Returns the compacted table read back."""
    readings.filter(F.col("tm").isNull()).write.mode("errorifexists").parquet(undated_path)
    compact = replica.representative_rows(readings).select(*READINGS_SCHEMA.fieldNames())
    dated = store.clustered(compact.withColumn("tm_date", F.to_date("tm")), "tm_date",
                            "meter_id", "tm")
    dated.write.mode("errorifexists").partitionBy("tm_date").parquet(out_path)
    return read_readings(spark, out_path).select(*READINGS_SCHEMA.fieldNames())


# ------------------------------------------------------------- sync ----

def _copy_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """One representative source row per key the target lacks."""
    if "tm" not in source.columns:
        raise ValueError("the source has no tm column to match rows on")
    return replica.representative_rows(replica.missing_rows(source, target))


def _max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def _with_target_ids(rows: DataFrame, target: DataFrame, node: str) -> DataFrame:
    """Fresh ids after the target's largest, and the node-tagged uid."""
    rows = rows.drop("id", "uid")
    return derive_uid(with_dense_ids(rows, _max_id(target) + 1), node)


def sync_missing_rows(spark: SparkSession, source: DataFrame, target_path: str,
                      node: str = "B") -> DataFrame:
    """Insert into the target the source rows whose key it lacks; never update
    or delete. The target generates ``id`` and ``uid``. Returns the inserted
    rows; a second run inserts nothing."""
    target = read_readings(spark, target_path)
    copy = _with_target_ids(_materialise(_copy_rows(source, target)), target, node)
    copy = _materialise(copy.select(*READINGS_SCHEMA.fieldNames()))
    store.append_by_name(spark, copy, target_path)
    return copy


def sync_both_ways(spark: SparkSession, a_path: str, b_path: str,
                   a_node: str = "A", b_node: str = "B") -> DataFrame:
    """Two-way insert-only replication decided on both pre-sync snapshots:
    what each side lacks is copied from the other, and copied rows are not
    sent back. Returns the copied rows with their ``direction``."""
    a, b = read_readings(spark, a_path), read_readings(spark, b_path)
    to_b = _materialise(_copy_rows(a, b).withColumn("direction", F.lit("to_replica")))
    to_a = _materialise(_copy_rows(b, a).withColumn("direction", F.lit("to_source")))
    cols = READINGS_SCHEMA.fieldNames()
    ins_b = _materialise(_with_target_ids(to_b.drop("direction"), b, b_node).select(*cols))
    ins_a = _materialise(_with_target_ids(to_a.drop("direction"), a, a_node).select(*cols))
    store.append_by_name(spark, ins_b, b_path)
    store.append_by_name(spark, ins_a, a_path)
    return to_b.unionByName(to_a)


def check_replica_agreement(spark: SparkSession, local: DataFrame, remote: DataFrame,
                            out_path: str) -> DataFrame:
    """Fail policy: write every key whose local and remote rows disagree to
    ``out_path``, then raise :class:`replica.ReplicaConflict` if there is any."""
    found = _materialise(replica.conflicts(local, remote))
    found.write.mode("errorifexists").parquet(out_path)
    if not found.isEmpty():
        raise replica.ReplicaConflict(f"conflicting keys listed in {out_path}")
    return found


def backfill_row_ids(spark: SparkSession, path: str, node: str = "A") -> DataFrame:
    """Give rows without ``id`` new ids after the current maximum (and their
    uid), rewriting the table; existing ids stay. Returns the changed rows."""
    store.finish_swap(spark, path)
    table = read_readings(spark, path)
    start = _max_id(table) + 1
    filled = derive_uid(with_dense_ids(table.filter(F.col("id").isNull()), start), node)
    filled = _materialise(filled.select(*READINGS_SCHEMA.fieldNames()))
    dated = DATE_PARTITION in table.columns
    if dated:  # only the dates that get new ids are written again
        filled = filled.withColumn(DATE_PARTITION, F.to_date("tm"))
        table = table.join(F.broadcast(filled.select(DATE_PARTITION).distinct().withColumnRenamed(DATE_PARTITION, "changed")),
                           F.col(DATE_PARTITION).eqNullSafe(F.col("changed")), "left_semi")
    whole = _materialise(table.filter(F.col("id").isNotNull()).unionByName(filled))
    store.swap_in(whole, path, DATE_PARTITION if dated else None)
    return filled.select(*READINGS_SCHEMA.fieldNames())


# -------------------------------------------------------- summaries ----

def summary_table_schema(unit: str, tz: str | None):
    return store.summary_schema(BUCKET[unit], ntz=tz is not None)


def read_summary(spark: SparkSession, path: str, unit: str, tz: str | None) -> DataFrame:
    return store.read_partitioned(spark, path, summary_table_schema(unit, tz))


def rebuild_summary(spark: SparkSession, readings: DataFrame, path: str, unit: str,
                    tz: str | None = None) -> DataFrame:
    """Drop and recreate a daily or monthly summary table from all readings."""
    summary = summarize(readings, unit, tz)
    store.replace_table(summary, path, BUCKET[unit])
    return read_summary(spark, path, unit, tz)


def shift_instant(ts: datetime, amount: int, unit: str) -> datetime:
    """``ts`` moved back by ``amount`` days, hours or calendar months (UTC)."""
    ts = ts.astimezone(UTC)
    if unit == "months":
        wall = shift_wall(ts.replace(tzinfo=None), "month", -amount)
        return wall.replace(tzinfo=UTC)
    return ts - timedelta(**{unit: amount})


def refresh_summary(spark: SparkSession, readings: DataFrame, path: str, as_of: datetime,
                    start_offset: tuple[int, str], end_offset: tuple[int, str],
                    unit: str, tz: str | None = None) -> DataFrame:
    """Late-data refresh: recompute the buckets lying wholly inside
    ``[as_of - start_offset, as_of - end_offset)`` from all readings and
    rewrite only their partitions; every other bucket keeps its stored rows.
    Offsets are ``(amount, "days" | "hours" | "months")``."""
    store.finish_swap(spark, path, BUCKET[unit])
    lo = shift_instant(as_of, *start_offset)
    hi = shift_instant(as_of, *end_offset)
    span = whole_buckets_inside(lo, hi, unit, tz)
    if span is not None:
        first, last = span
        b0, b1 = utc_bounds(first, last, unit, tz)
        fresh = summarize(range_filter(readings, b0, b1), unit, tz)
        col = BUCKET[unit]
        inside = (F.col(col) >= bucket_literal(first, tz)) & (F.col(col) <= bucket_literal(last, tz))
        fresh = _materialise(fresh.filter(inside))
        stored = read_summary(spark, path, unit, tz)
        # A bucket that lost all its readings has no row that could replace it.
        held = stored.filter(inside).select(col, "_metadata.file_path")
        store.empty_partitions(held.join(fresh.select(col).distinct(), col, "left_anti"))
        store.swap_in(fresh, path, col)
    return read_summary(spark, path, unit, tz)


def summary_freshness(summary: DataFrame, readings: DataFrame, bucket_col: str = "day") -> DataFrame:
    """Per meter with readings: the latest stored summary day, the UTC day of
    its latest reading and the whole days between them."""
    latest = (readings.filter(F.col("tm").isNotNull()).groupBy("meter_id")
              .agg(F.date_trunc("DAY", F.max("tm")).alias("source_day")))
    stored = summary.groupBy("meter_id").agg(F.max(bucket_col).alias("summary_day"))
    out = latest.join(stored, "meter_id", "left")
    return out.select("meter_id", "summary_day", "source_day",
                      F.datediff(F.to_date("source_day"), F.to_date("summary_day"))
                      .cast("int").alias("lag_days"))

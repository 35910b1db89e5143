"""Jobs that write tables: laws on small inputs built here."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattline.operators.summaries import summarize
from wattline.plans import jobs
from wattline.session import new_work_dir
from wattline.sources.tables import READINGS_SCHEMA

UTC = dt.timezone.utc
COLS = READINGS_SCHEMA.fieldNames()


def reading(meter, tm, p1=None, p2=None, n1=None, n2=None, pwr=0, id_=None, ing=None, net=None):
    return {"meter_id": meter, "tm": tm, "net": net, "pwr": pwr, "p1": p1, "p2": p2, "n1": n1,
            "n2": n2, "id": id_, "uid": None if id_ is None else f"A{id_}",
            "ingested_at": ing or tm or dt.datetime(2024, 1, 1, tzinfo=UTC)}


def frame(spark, rows):
    def dec(v):
        return None if v is None else Decimal(str(v))
    full = [tuple(dec(r.get(c)) if c in ("net", "p1", "p2", "n1", "n2", "gas", "cs0", "wtr")
                  else r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


def t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# One meter across the spring clock change of 2024, with an empty UTC day,
# single-reading days and a NULL at a bucket boundary (values made up).
CLOCK_CHANGE = [
    ("2024-03-29 00:00", 100.0, 200.0, 10.0, 20.0),
    ("2024-03-29 12:00", 101.0, 202.0, 10.5, 20.0),
    ("2024-03-29 23:30", 102.0, 203.0, 10.5, 21.0),
    ("2024-03-31 06:00", 105.0, None, 11.0, 21.0),
    ("2024-03-31 21:30", 106.5, 206.0, 11.0, 23.0),
    ("2024-03-31 22:30", 107.0, 206.0, 11.0, 23.0),
    ("2024-04-01 08:00", 108.0, 207.0, 12.0, 23.0),
]


def _deltas(df, col):
    out = {}
    for r in df.collect():
        key = r[col].strftime("%m-%d")
        out[key] = tuple(None if r[f"last_{c}"] is None or r[f"first_{c}"] is None
                         else float(r[f"last_{c}"] - r[f"first_{c}"]) for c in ("p1", "p2", "n1", "n2"))
    return out


def test_clock_change_by_hand(spark):
    df = frame(spark, [reading(1, t(s), p1, p2, n1, n2) for s, p1, p2, n1, n2 in CLOCK_CHANGE])
    utc_days = _deltas(summarize(df, "day", None), "day")
    assert utc_days == {"03-29": (2, 3, 0.5, 1), "03-31": (2, None, 0, 2), "04-01": (0, 0, 0, 0)}
    local_days = _deltas(summarize(df, "day", "Europe/Amsterdam"), "day")
    assert local_days == {"03-29": (1, 2, 0.5, 0), "03-30": (0, 0, 0, 0),
                          "03-31": (1.5, None, 0, 2), "04-01": (1, 1, 1, 0)}
    assert _deltas(summarize(df, "month", None), "month") == {"03-01": (7, 6, 1, 3),
                                                              "04-01": (0, 0, 0, 0)}
    assert _deltas(summarize(df, "month", "Europe/Amsterdam"), "month") == {
        "03-01": (6.5, 6, 1, 3), "04-01": (1, 1, 1, 0)}


def test_ties_pick_one_representative(spark):
    base = t("2024-01-01 10:00")
    rows = [reading(1, base, p1=5, id_=9, ing=t("2024-01-01 10:05")),
            reading(1, base, p1=7, id_=3, ing=t("2024-01-01 10:01")),
            reading(1, base, p1=6, id_=None, ing=t("2024-01-01 10:01")),
            reading(1, t("2024-01-01 11:00"), p1=8, id_=4)]
    s = summarize(frame(spark, rows), "day", None, cols=("p1",)).first()
    assert (float(s.first_p1), float(s.last_p1)) == (7.0, 8.0)


def _table(spark, name, rows):
    path = os.path.join(new_work_dir(spark, name), "t")
    frame(spark, rows).write.parquet(path)
    return path


def test_sync_inserts_each_missing_key_once(spark):
    a, b = t("2024-02-01 00:00"), t("2024-02-01 00:10")
    source = frame(spark, [reading(1, a, p1=1, id_=1), reading(1, a, p1=1, id_=2),
                           reading(1, b, p1=2, id_=3), reading(1, None, p1=3, id_=4),
                           reading(2, a, p1=4, id_=5)])
    target = _table(spark, "sync", [reading(2, a, p1=9, id_=40)])
    first = jobs.sync_missing_rows(spark, source, target)
    rows = sorted((r.meter_id, r.tm, r.id, r.uid) for r in first.collect())
    assert [(m, tm) for m, tm, _, _ in rows] == [(1, a.replace(tzinfo=None)), (1, b.replace(tzinfo=None))]
    assert sorted(r[2] for r in rows) == [41, 42]
    assert all(uid == f"B{i}" for _, _, i, uid in rows)
    assert jobs.sync_missing_rows(spark, source, target).count() == 0
    kept = jobs.read_readings(spark, target).filter("meter_id = 2").first()
    assert float(kept.p1) == 9.0


def test_sync_needs_tm(spark):
    target = _table(spark, "sync_tm", [reading(2, t("2024-02-01 00:00"), id_=1)])
    with pytest.raises(ValueError):
        jobs.sync_missing_rows(spark, frame(spark, []).drop("tm"), target)


def test_sync_both_ways_converges(spark):
    a, b, c = t("2024-02-01 00:00"), t("2024-02-01 00:10"), t("2024-02-01 00:20")
    pa = _table(spark, "two_a", [reading(1, a, id_=1), reading(1, b, id_=2)])
    pb = _table(spark, "two_b", [reading(1, b, id_=7), reading(1, c, id_=8)])
    moved = {(r.direction, r.tm) for r in jobs.sync_both_ways(spark, pa, pb).collect()}
    assert moved == {("to_replica", a.replace(tzinfo=None)), ("to_source", c.replace(tzinfo=None))}
    keys = [sorted(r.tm for r in jobs.read_readings(spark, p).select("tm").collect()) for p in (pa, pb)]
    assert keys[0] == keys[1]
    assert jobs.sync_both_ways(spark, pa, pb).count() == 0


def test_backfill_ids_are_dense_after_max(spark):
    rows = [reading(1, t(f"2024-03-01 0{i}:00"), id_=(10 + i if i % 2 else None)) for i in range(8)]
    rows.append(dict(rows[0]))  # an identical copy gets its own id
    path = _table(spark, "backfill", rows)
    filled = jobs.backfill_row_ids(spark, path)
    assert sorted(r.id for r in filled.collect()) == [18, 19, 20, 21, 22]
    table = jobs.read_readings(spark, path)
    assert table.filter("id IS NULL").count() == 0
    assert table.filter("uid <> concat('A', cast(id AS string))").count() == 0


def test_append_by_name_and_dry_run(spark):
    path = _table(spark, "append", [reading(1, t("2024-01-01 00:00"), p1=1)])
    batch = spark.createDataFrame([(2, t("2024-01-02 00:00"), 5)], "tm_x long, tm timestamp, pwr int")
    with pytest.raises(ValueError):
        jobs.append_readings(spark, batch, path)
    ok = batch.select(F.col("tm_x").alias("meter_id"), "tm", "pwr")
    jobs.append_readings(spark, ok, path, dry_run=True)
    assert jobs.read_readings(spark, path).count() == 1
    jobs.append_readings(spark, ok, path)
    new = jobs.read_readings(spark, path).filter("meter_id = 2").first()
    assert new.pwr == 5 and new.p1 is None and new.ingested_at is None


def test_ensure_table_creates_once(spark):
    path = os.path.join(new_work_dir(spark, "ensure"), "readings")
    first = [tuple(r) for r in jobs.ensure_readings_table(spark, path).collect()]
    assert [r[1] for r in first][:3] == ["meter_id", "tm", "net"] and len(first) == 15
    assert [tuple(r) for r in jobs.ensure_readings_table(spark, path).collect()] == first


def test_refresh_laws(spark, root_small):
    from wattline.sources.tables import readings
    r = readings(spark, root_small)
    work = new_work_dir(spark, "refresh")
    stale, full = f"{work}/stale", f"{work}/full"
    cutoff = t("2023-06-01 00:00")
    jobs.rebuild_summary(spark, r.filter(F.col("ingested_at") < F.lit(cutoff)), stale, "day")
    rebuilt = jobs.rebuild_summary(spark, r, full, "day")
    as_of = t("2030-01-01 00:00")
    refreshed = jobs.refresh_summary(spark, r, stale, as_of, (100000, "days"), (0, "days"), "day")
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_refresh_touches_only_the_window(spark):
    d1, d2 = t("2024-05-01 10:00"), t("2024-05-20 10:00")
    early = frame(spark, [reading(1, d1, p1=1), reading(1, d2, p1=1)])
    late = frame(spark, [reading(1, d1, p1=1), reading(1, d1 + dt.timedelta(hours=2), p1=3),
                         reading(1, d2, p1=1), reading(1, d2 + dt.timedelta(hours=2), p1=5)])
    path = os.path.join(new_work_dir(spark, "window"), "s")
    jobs.rebuild_summary(spark, early, path, "day")
    out = jobs.refresh_summary(spark, late, path, t("2024-05-25 00:00"), (10, "days"),
                               (1, "hours"), "day")
    got = {r.day.day: float(r.last_p1) for r in out.collect()}
    assert got == {1: 1.0, 20: 5.0}


def test_ingest_rerun_adds_nothing(spark, root_small):
    from wattline.sources.tables import payloads, readings
    work = new_work_dir(spark, "ingest")
    table = f"{work}/readings"
    readings(spark, root_small).write.parquet(table)
    first = jobs.ingest_payloads(spark, payloads(spark, root_small), table, f"{work}/q")
    assert first.count() > 0
    assert first.groupBy("meter_id", "tm").count().filter("count > 1").count() == 0
    again = jobs.ingest_payloads(spark, payloads(spark, root_small), table, f"{work}/q")
    assert again.count() == 0
    quarantined = spark.read.parquet(f"{work}/q")
    assert quarantined.count() == quarantined.select("seq").distinct().count() > 0


def test_dense_ids_with_step(spark):
    from wattline.operators.ids import derive_uid, with_dense_ids
    df = spark.range(0, 50, numPartitions=4).withColumnRenamed("id", "k")
    out = derive_uid(with_dense_ids(df, 101, step=2), "B").collect()
    assert sorted(r.id for r in out) == list(range(101, 201, 2))
    assert all(r.uid == f"B{r.id}" for r in out)


def test_bucket_bounds_keep_empty_buckets(spark):
    from wattline.operators.reports import bucket_bounds
    rows = [reading(1, t("2024-03-29 05:00")), reading(1, t("2024-03-29 20:00")),
            reading(1, t("2024-03-31 06:00"))]
    meters = spark.createDataFrame([(2,)], "meter_id long")
    starts = [dt.datetime(2024, 3, 29), dt.datetime(2024, 3, 30), dt.datetime(2024, 3, 31)]
    got = {(r.meter_id, r.time.day): (r.min_tm, r.max_tm)
           for r in bucket_bounds(frame(spark, rows), meters, starts, "day", None).collect()}
    assert len(got) == 6 and got[(1, 30)] == (None, None) and got[(2, 29)] == (None, None)
    assert got[(1, 29)] == (dt.datetime(2024, 3, 29, 5), dt.datetime(2024, 3, 29, 20))


def test_nightly_maintenance_second_run_is_quiet(spark, root_small):
    from wattline.plans.maintenance import nightly_maintenance
    from wattline.sources.tables import read_table
    from wattline.sources.warehouse import Warehouse
    wh = Warehouse(new_work_dir(spark, "nightly"))
    for name in ("readings", "replica_readings", "payloads"):
        read_table(spark, root_small, name).write.parquet(wh.path(name))
    as_of = t("2024-12-20 03:00")
    first = dict(nightly_maintenance(spark, wh, as_of).collect())
    assert first["ingest_payloads"] > 0 and first["sync_replica"] > 0
    second = dict(nightly_maintenance(spark, wh, as_of).collect())
    assert second["ingest_payloads"] == 0 and second["sync_replica"] == 0
    daily = jobs.read_summary(spark, wh.daily_summary, "day", None)
    rebuilt = summarize(jobs.read_readings(spark, wh.readings), "day", None)
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_sync_from_empty_source_inserts_nothing(spark):
    target = _table(spark, "sync_empty", [reading(2, t("2024-02-01 00:00"), id_=1)])
    assert jobs.sync_missing_rows(spark, frame(spark, []), target).count() == 0
    assert jobs.read_readings(spark, target).count() == 1


def test_refresh_empties_only_the_day_that_lost_its_readings(spark):
    days = ["2024-05-01", "2024-05-02", "2024-05-03"]
    rows = frame(spark, [reading(1, t(f"{d} 10:00"), i) for i, d in enumerate(days)])
    path = new_work_dir(spark, "emptied")
    jobs.rebuild_summary(spark, rows, path, "day")
    kept = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=2024-05-01*/*.parquet")}
    left = rows.filter(F.to_date("tm") != dt.date(2024, 5, 2))
    out = jobs.refresh_summary(spark, left, path, t("2024-05-04 00:00"), (2, "days"), (0, "days"), "day")
    assert sorted(str(r.day.date()) for r in out.collect()) == [days[0], days[2]]
    assert kept and kept == {f: os.stat(f).st_mtime_ns for f in kept}

"""Consolidated readings, seeded nodes, the meter list and published panels, on small made-up tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.compare import spark_rows
from tests.test_jobs import frame, reading, t
from wattline.plans import jobs
from wattline.plans.meter_list import build_meter_list, known_meters, read_meter_list
from wattline.plans.publishing import publish_dashboard
from wattline.plans.seeding import declare, seed_node
from wattline.session import new_work_dir
from wattline.sources import store
from wattline.sources.tables import METERS_SCHEMA, PAYLOADS_SCHEMA, READINGS_SCHEMA

NOON = t("2024-06-01 12:00")
SECOND = int(NOON.timestamp())


def landed(spark, *rows):
    return spark.createDataFrame([(seq, meter, NOON, status, f'[{{"tm": {SECOND + at}, "pwr": {seq}}}]') for seq, meter, at, status in rows],
                                 PAYLOADS_SCHEMA)


def registered(spark, **zones):
    rows = [(int(k[1:]), "s", tz, NOON, None, False, 2, "f", None) for k, tz in zones.items()]
    return spark.createDataFrame(rows, METERS_SCHEMA)


def test_a_new_node_generates_what_its_schema_declares(spark):
    source = frame(spark, [reading(1, NOON, 5, 6, 1, 2, pwr=1, id_=70, net=99), reading(1, NOON, 5, 6, 1, 2, pwr=2, id_=60, net=99),
                           reading(2, NOON, 5, None, 1, 2, id_=80, net=99), reading(2, None, 1)])
    path = new_work_dir(spark, "seed")
    store.ensure_table(spark, path, declare(READINGS_SCHEMA, identity="id", uid="concat('C', id)", net="p1 + p2 - n1 - n2", pwr="1000"))
    assert seed_node(spark, source, path) == 2
    assert seed_node(spark, source, path) == 0
    more = frame(spark, [reading(3, NOON, 1, 1, 1, 1, id_=1)])
    assert seed_node(spark, more, path) == 1
    rows = {r.meter_id: r for r in spark.read.parquet(path).collect()}
    assert {m: r.net for m, r in rows.items()} == {1: Decimal(8), 2: None, 3: Decimal(0)}
    assert sorted(r.id for r in rows.values()) == [1, 2, 3] and rows[3].id == 3
    assert all(r.uid == f"C{r.id}" and r.pwr == 1000 for r in rows.values())


def test_a_new_node_that_takes_no_key_stays_empty(spark):
    path = new_work_dir(spark, "seed")
    store.ensure_table(spark, path, declare(READINGS_SCHEMA, identity="meter_id"))
    with pytest.raises(ValueError, match="meter_id"):
        seed_node(spark, frame(spark, [reading(1, NOON)]), path)
    assert spark.read.parquet(path).isEmpty()


def test_meter_list_equals_one_built_anew(spark):
    folder = new_work_dir(spark, "list")
    store.ensure_table(spark, f"{folder}/readings", READINGS_SCHEMA)
    store.append_by_name(spark, frame(spark, [reading(1, NOON), reading(2, None)]), f"{folder}/readings")
    meters, raw = registered(spark, m1=None, m5=None), landed(spark, (1, 1, 60, 200), (2, 3, 5, 200), (3, 4, 5, 500))
    build_meter_list(spark, jobs.read_readings(spark, f"{folder}/readings"), meters, f"{folder}/list")
    for _ in range(2):
        jobs.ingest_payloads(spark, raw, f"{folder}/readings", f"{folder}/rejects", meter_list=f"{folder}/list")
        found = spark_rows(read_meter_list(spark, f"{folder}/list"))
        assert found == spark_rows(known_meters(jobs.read_readings(spark, f"{folder}/readings"), meters))
        assert [r[:2] for r in found] == [(1, True), (2, False), (3, False), (5, True)]


def test_panels_follow_each_sites_calendar(spark):
    """Just before midnight in London it is New Year in Amsterdam, and morning in Auckland."""
    clock, path = t("2023-12-31 23:30"), new_work_dir(spark, "panels")
    meters = registered(spark, m1="Europe/London", m2="no such place", m3="Pacific/Auckland")
    rows = frame(spark, [r for m in (1, 2, 3, 4) for r in (
        reading(m, t("2023-12-31 22:00"), 1, 0, 5, 0), reading(m, t("2023-12-31 23:10"), 2, 0, 6, 0), reading(m, t("2023-12-31 23:50"), 4, 0, 9, 0))])
    out = publish_dashboard(spark, rows, meters, [clock, clock], path, "Europe/Amsterdam")
    assert out.count() == 4 * 26
    used = {(r.panel, r.meter_id, str(r.time)[:10]): (int(r.from_net), int(r.to_net)) for r in out.filter("from_net != 0").collect()}
    want = {1: ("2023-12-31", "2023-12-01", (3, -4)), 2: ("2024-01-01", "2024-01-01", (2, -3)),
            3: ("2024-01-01", "2024-01-01", (3, -4)), 4: ("2024-01-01", "2024-01-01", (2, -3))}
    assert used == {k: v for m, (day, month, v) in want.items() for k in (("day", m, day), ("month", m, month))}
    known = spark.createDataFrame([(1,)], "meter_id long")
    again = publish_dashboard(spark, rows, meters, [t("2024-05-31 12:00")], path, "Europe/Amsterdam", known)
    assert again.groupBy("as_of").count().orderBy("as_of").collect()[0]["count"] == 104 and again.count() == 130

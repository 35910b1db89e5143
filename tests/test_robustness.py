"""Jobs on input and at times that are out of the ordinary."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.test_jobs import frame, reading, t
from wattline.plans import jobs
from wattline.plans.maintenance import nightly_maintenance
from wattline.session import new_work_dir
from wattline.sources import store
from wattline.sources.tables import PAYLOADS_SCHEMA, READINGS_SCHEMA
from wattline.sources.warehouse import Warehouse

# Bodies are made up for the test, with the reason each must get.
BODIES = [
    ('[{"tm": 1700000000, "pwr": 5}]', None), (' [{"tm": 1700000010}] ', None), ('[{"tm": 1.7e9, "net": null}]', None),
    ('[{"tm":8}] trailing', "json"), ('[{"tm":8}][{"tm":9}]', "json"), ('[{"tm":8}], [{"tm":9}]', "json"),
    ('[{"tm":1e30}]', "no_tm"), ('[{"tm":100000000000000000000000000}]', "no_tm"),
    ('[{"tm":1700000000000}]', "no_tm"), ('[{"tm":1700000000000000}]', "no_tm"),
    ('[{"tm":1700000020,"pwr":3000000000}]', "bad_value"), ('[{"tm":1700000020,"pwr":1e30}]', "bad_value"),
    ('[{"tm":1700000020,"p1":1e30}]', "bad_value"), ('{"tm":8}', "not_array"), ("[]", "no_element"),
]


def payloads(spark, bodies, start=0):
    rows = [(start + i, 1, datetime(2024, 12, 1, tzinfo=timezone.utc), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def test_nightly_job_fills_an_empty_warehouse_at_a_month_end(spark):
    wh = Warehouse(new_work_dir(spark, "empty"))
    payloads(spark, [b for b, _ in BODIES]).write.parquet(wh.landed_payloads)
    as_of = datetime(2024, 5, 31, 3, tzinfo=timezone.utc)
    first, second = (dict(nightly_maintenance(spark, wh, as_of).collect()) for _ in range(2))
    assert first["ingest_payloads"] == first["sync_replica"] == 2
    assert second["ingest_payloads"] == second["sync_replica"] == 0


@pytest.mark.parametrize("day", ["2024-05-31", "2024-07-31", "2024-12-31", "2025-05-29"])
def test_months_back_end_on_a_day_that_exists(day):
    back = jobs.shift_instant(t(day), 3, "months")
    assert timedelta(days=88) < t(day) - back < timedelta(days=94)


def test_a_table_laid_out_by_date_takes_new_rows(spark):
    root = new_work_dir(spark, "dated")
    rows = frame(spark, [reading(1, t("2024-01-01 10:00"), p1=1, id_=4), reading(1, t("2024-01-02 10:00"), p1=2)])
    jobs.dedupe_readings(spark, rows, f"{root}/readings", f"{root}/undated")
    jobs.ingest_payloads(spark, payloads(spark, [BODIES[0][0]]), f"{root}/readings", f"{root}/rejects")
    table = jobs.read_readings(spark, f"{root}/readings")
    assert table.where("tm_date = '2023-11-14'").count() == 1 and table.count() == 3
    assert jobs.backfill_row_ids(spark, f"{root}/readings").count() == 2
    assert sorted(r.id for r in jobs.read_readings(spark, f"{root}/readings").collect()) == [4, 5, 6]
    assert jobs.sync_missing_rows(spark, frame(spark, [reading(2, t("2024-01-02 10:00"))]), f"{root}/readings").count() == 1
    assert jobs.read_readings(spark, f"{root}/readings").count() == 4


def test_a_partitioned_table_is_ensured_twice(spark):
    path = f"{new_work_dir(spark, 'ensured')}/summary"
    schema = store.summary_schema("day", ntz=False)
    for _ in range(2):
        assert {*store.ensure_table(spark, path, schema, ["day"]).fieldNames()} == {*schema.fieldNames()}
    assert store.read_partitioned(spark, path, schema).count() == 0


def test_refresh_drops_days_without_readings(spark):
    path = f"{new_work_dir(spark, 'emptied')}/daily"
    rows = frame(spark, [reading(1, t(f"2024-01-0{d} 10:00"), p1=d) for d in (1, 2, 3)])
    jobs.rebuild_summary(spark, rows, path, "day")
    left = rows.where(F.col("tm") < F.lit(t("2024-01-02")))
    found = jobs.refresh_summary(spark, left, path, t("2024-02-01"), (740, "days"), (1, "hours"), "day")
    assert [r.day.day for r in found.collect()] == [1]


MERGE = """
import sys
from datetime import datetime
from wattline.session import build_session
from wattline.streaming.merge import merge_extremes
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[1] + "/checkpoints"})
for value in (1, 9):
    batch = spark.sql(f"SELECT 7L AS meter_id, TIMESTAMP_NTZ '2024-03-01 00:00:00' AS month, {value} AS first, {value} AS last")
    merge_extremes(batch, sys.argv[1] + "/table", ["meter_id", "month"], "month")
print("MERGED", *spark.read.parquet(sys.argv[1] + "/table").select("first", "last").collect()[0])
"""

"""Statements and supplier checks: against DuckDB, and small cases worked by hand."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import duck_for
from tests.test_jobs import frame, reading, t
from wattline.operators.asof import readings_at
from wattline.plans import billing, energy
from wattline.sources.tables import readings

CASES = [(billing.monthly_meter_statement, billing.MONTHLY_METER_STATEMENT_SQL),
         (billing.reconcile_supplier_energy, billing.RECONCILE_SUPPLIER_ENERGY_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("scale", ["root_small", "root_mid", "root_odd"])
def test_matches_duckdb(spark, query, sql, scale, request):
    root = request.getfixturevalue(scale)
    assert assert_same(query(spark, root), duck_for(root), sql) > 0


def test_statement_of_a_swapped_meter(spark):
    # Made up: a NULL between two values, a swap on 3 February, and a month whose p2 is never there.
    rows = frame(spark, [
        reading(1, t("2024-01-10"), 100, 50, 7, None), reading(1, t("2024-01-20"), None, 51, 7, None),
        reading(1, t("2024-01-31 22:59"), 110, 51, 8, None),  # still January in Amsterdam
        reading(1, t("2024-01-31 23:00"), 111, 51, 8, None),  # 1 February
        reading(1, t("2024-02-03"), 2, 1, 0, None), reading(1, t("2024-04-01"), 5, None, 0, None)])
    got = [(r.month.month, *[None if v is None else float(v) for v in r[2:]])
           for r in billing.monthly_statement(rows, "Europe/Amsterdam").orderBy("month").collect()]
    assert got == [(1, 11, 1, 0, 110, 51, 8, None), (2, 4, 0, 3, 2, 1, 0, None), (4, 3, 0, 0, 5, 1, 0, None)]


def test_all_months_add_up_to_last_minus_first(spark, root_small):
    rows = readings(spark, root_small)
    falls = billing.monthly_statement(rows, "UTC").groupBy("meter_id").agg(
        F.sum("restarts").alias("restarts"), F.sum("import_kwh").alias("total")).filter("restarts = 0")
    ends = rows.filter("tm is not null").groupBy("meter_id").agg(*[
        (F.max(x) - F.min(x)).alias(x) for x in ("p1", "p2")])
    both = falls.join(ends, "meter_id").collect()
    assert len(both) > 5
    assert all(r.total == (r.p1 or 0) + (r.p2 or 0) for r in both)


def test_stale_and_disputed_hours(spark):
    # Made up: readings at 0:00 and 2:00, then none for a day.
    rows = frame(spark, [reading(1, t("2024-05-01 00:00"), 10, None, 1, 1), reading(1, t("2024-05-01 02:00"), 13, None, 1, 2)])
    d = Decimal
    hours = spark.createDataFrame([
        (1, t("2024-04-30 23:00"), d(1), d(0)),  # nothing known yet at its start
        (1, t("2024-05-01 00:00"), d(1), d(0)), (1, t("2024-05-01 00:00"), d(1), d(0)),  # delivered twice, alike
        (1, t("2024-05-01 01:00"), d(2), d(1)),
        (1, t("2024-05-01 03:00"), d(2), d(0)), (1, t("2024-05-01 03:00"), d(3), d(0)),  # disputed
        (1, t("2024-05-01 04:00"), None, d(0)),
        (1, t("2024-05-02 00:00"), d(4), d(0)),
        (1, t("2024-05-02 01:00"), d(5), d(0)),  # the last reading is 24 hours old at its end
        (2, t("2024-05-01 00:00"), d(9), d(9))], "meter_id long, tm timestamp, kwh_import decimal(18,3), kwh_export decimal(18,3)")
    got = {(r.meter_id, r.month.month): [*r][2:] for r in billing.reconcile(hours, rows).collect()}
    assert got == {(1, 4): [1, 0, 0, None, None, None, None], (2, 5): [1, 0, 0, None, None, None, None],
                   (1, 5): [6, 1, 3, d(7), d(3), d(1), d(1)]}


def test_latest_reading_across_days(spark):
    rows = frame(spark, [reading(1, t("2024-05-01 10:00"), 1), reading(1, t("2024-05-04 10:00"), 4)])
    asked = spark.createDataFrame([(1, t(f"2024-05-0{i} 10:00")) for i in range(1, 7)], "meter_id long, tm timestamp")
    found = readings_at(asked, rows, ["p1"], timedelta(days=2)).orderBy("tm").collect()
    assert [r.reading and int(r.reading.p1) for r in found] == [1, 1, None, 4, 4, None]
    assert readings_at(asked.limit(0), rows, ["p1"], timedelta(days=2)).count() == 0


def test_year_to_date_curves(spark):
    # Made up: two years of one meter, with a day missing and a net export.
    daily = spark.createDataFrame([(1, 2023, 1, Decimal(5)), (1, 2023, 60, Decimal(-2)), (1, 2024, 1, Decimal(7)), (1, 2024, 60, Decimal(1))],
                                  "meter_id long, year int, doy int, net_kwh decimal(18,3)")
    curves = energy.overlay(energy.ytd(daily)).collect()
    assert sorted((r.metric, str(r.time.date()), int(r.value)) for r in curves) == [
        ("2023", "2000-01-01", 5), ("2023", "2000-02-29", 3), ("2024", "2000-01-01", 7), ("2024", "2000-02-29", 8)]

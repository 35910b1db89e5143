"""Physical plans: filters reach the scan, no pair-producing joins, top-n
per meter is limited before the shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from wattline.plans import dashboards, energy, monitoring, replication, status, summaries

QUERIES = [getattr(m, n) for m, names in (
    (summaries, ["daily_summary", "monthly_summary_local", "daily_balance", "fleet_daily_usage",
                 "top_importers_month", "latest_summary_days"]),
    (dashboards, ["year_by_month", "two_years_by_month", "last_n_days", "current_day_usage"]),
    (monitoring, ["average_power", "daily_reading_counts", "meter_last_seen", "reading_gaps",
                  "register_drops", "newest_readings_per_meter", "boundary_readings_by_month",
                  "validate_reading_key", "late_arrivals_by_day"]),
    (status, ["hourly_status_grid"]), (energy, ["year_overlay"]),
    (replication, ["replica_conflicts", "replica_diff_summary", "rows_missing_on_replica"]),
) for n in names]


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pair_producing_join(spark, root_small, fn):
    text = plan(fn(spark, root_small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("fn", [dashboards.last_n_days, dashboards.year_by_month,
                                dashboards.current_month_usage, monitoring.recent_readings])
def test_time_range_reaches_the_scan(spark, root_small, fn):
    text = plan(fn(spark, root_small))
    assert "PushedFilters: [IsNotNull(tm), GreaterThanOrEqual(tm," in text


def test_report_scans_only_needed_columns(spark, root_small):
    text = plan(dashboards.last_n_days(spark, root_small))
    for unused in ("ts0", "cs0", "gts", "wtr", "uid"):
        assert f"{unused}:" not in text


def test_newest_rows_are_limited_before_the_shuffle(spark, root_small):
    text = plan(monitoring.newest_readings_per_meter(spark, root_small), "simple")
    below_exchange = text.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in below_exchange


def test_summary_is_one_shuffle(spark, root_small):
    text = plan(summaries.daily_summary(spark, root_small), "simple")
    assert text.count("Exchange") == 1


def test_dated_readings_prune_folders(spark, root_small):
    from wattline.plans import jobs
    from wattline.plans.params import AS_OF, TZ
    from wattline.operators import reports
    from wattline.session import new_work_dir
    from wattline.sources.tables import meters, read_table, readings
    work = new_work_dir(spark, "dated")
    jobs.dedupe_readings(spark, readings(spark, root_small), f"{work}/readings.parquet",
                         f"{work}/undated")
    dated = read_table(spark, work, "readings", dated=True)
    text = plan(reports.last_n_days(dated, meters(spark, root_small), AS_OF, TZ))
    assert "PartitionFilters: [isnotnull(tm_date" in text and "tm_date" in text
    flat = reports.last_n_days(readings(spark, root_small), meters(spark, root_small), AS_OF, TZ)
    got = reports.last_n_days(dated, meters(spark, root_small), AS_OF, TZ)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, flat.collect()))

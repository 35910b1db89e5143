"""Monitoring, status, energy and sequence queries against DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from wattline.plans import energy, monitoring as m, status

CASES = [
    (m.average_power, m.AVERAGE_POWER_SQL),
    (m.daily_reading_counts, m.DAILY_READING_COUNTS_SQL),
    (m.duplicate_reading_keys, m.DUPLICATE_READING_KEYS_SQL),
    (m.recent_readings, m.RECENT_READINGS_SQL),
    (m.table_row_counts, m.TABLE_ROW_COUNTS_SQL),
    (m.meter_last_seen, m.METER_LAST_SEEN_SQL),
    (m.late_arrivals_by_day, m.LATE_ARRIVALS_BY_DAY_SQL),
    (m.validate_reading_key, m.VALIDATE_READING_KEY_SQL),
    (m.reading_gaps, m.READING_GAPS_SQL),
    (m.register_drops, m.REGISTER_DROPS_SQL),
    (m.newest_readings_per_meter, m.NEWEST_READINGS_PER_METER_SQL),
    (m.boundary_readings_by_month, m.BOUNDARY_READINGS_BY_MONTH_SQL),
    (status.status_series, status.STATUS_SERIES_SQL),
    (status.hourly_status_counts, status.HOURLY_STATUS_COUNTS_SQL),
    (energy.daily_net, energy.DAILY_NET_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_matches_sql(spark, root_mid, root_odd, fn, sql, scale):
    root = root_mid if scale == "mid" else root_odd
    assert_same(fn(spark, root), duck_for(root), sql)


def test_key_check_on_empty_table(spark):
    from wattline.plans.monitoring import key_candidates
    from wattline.sources.tables import READINGS_SCHEMA
    empty = spark.createDataFrame([], READINGS_SCHEMA)
    rows = {r.candidate: (r.null_rows, r.duplicate_values, r.is_key)
            for r in key_candidates(empty, [["tm"], ["meter_id", "tm"]]).collect()}
    assert rows == {"tm": (0, 0, True), "meter_id,tm": (0, 0, True)}


def test_hourly_grid_by_hand(spark):
    from datetime import datetime, timezone
    at = lambda hour, minute=0: datetime(2024, 3, 25, hour, minute, tzinfo=timezone.utc)
    events = spark.createDataFrame(
        [(1, at(0, 10), "planned", "solar"), (2, at(0, 50), "planned", "solar"), (3, at(2), "planned", "solar"),
         (4, at(1, 30), None, "solar"), (5, at(5), "late", "solar")],
        "id long, created timestamp, status_name string, type string")
    got = {(r.status, r.time.hour): r.number for r in status.hourly_grid(events, at(0), at(2)).collect()}
    assert got == {("planned", 0): 2, ("planned", 1): 0, ("planned", 2): 1, (None, 0): 0, (None, 1): 0, (None, 2): 0}

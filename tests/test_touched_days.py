"""Refreshes that recompute only touched days: the log by hand, a stop at every write, untouched files."""

from __future__ import annotations

import pytest

from tests.compare import spark_rows
from tests.test_jobs import frame, reading, t
from wattline.operators.summaries import summarize
from wattline.plans import touched_days
from wattline.session import new_work_dir
from wattline.sources import store
from wattline.sources.warehouse import Warehouse

BUILT = t("2024-05-10 12:00")


def arrived(tm, at, p1, p2=0):
    return reading(1, t(tm), p1, p2, 0, 0, ing=t(at))


ROWS = [
    arrived("2024-05-01 08:00", "2024-05-01 08:00", 10), arrived("2024-05-01 20:00", "2024-05-01 20:00", 12),
    arrived("2024-05-02 08:00", "2024-05-02 08:00", 20),
    # The first refresh, at 12:00 on the 11th: a late end of the 1st, and a new day.
    arrived("2024-05-01 22:00", "2024-05-10 12:00", 15), arrived("2024-05-10 13:00", "2024-05-10 13:00", 30),
    # Arrived exactly at a refresh, so the next one takes it; nothing changes in between readings.
    arrived("2024-05-01 21:00", "2024-05-11 12:00", 13),
    # Two refreshes later, and a repeat of one arrival.
    arrived("2024-05-10 14:00", "2024-05-13 12:30", 31), arrived("2024-05-10 14:00", "2024-05-13 12:30", 31),
    # Without a device time a reading touches no day.
    reading(1, None, 99, ing=t("2024-05-11 13:00"))]
WANT = [("2024-05-11 12:00:00", "2024-05-01 00:00:00", 1, "changed", 2, 5), ("2024-05-11 12:00:00", "2024-05-10 00:00:00", 1, "new", None, 0),
        ("2024-05-12 12:00:00", "2024-05-01 00:00:00", 1, "same", 5, 5), ("2024-05-14 12:00:00", "2024-05-10 00:00:00", 2, "changed", 0, 1)]


def changes(log):
    rows = log.selectExpr("string(run)", "string(day)", "arrivals", "change", "int(import_before)", "int(import_after)").collect()
    return sorted(map(tuple, rows))


def built(spark, rows):
    wh = Warehouse(new_work_dir(spark, "touched"))
    touched_days.build_summary(spark, rows, wh, BUILT)
    return wh


def summary(spark, wh):
    return spark_rows(touched_days.read_summary(spark, wh.daily_summary, "day", None))


def test_log_is_the_same_for_one_call_and_for_one_a_day(spark):
    rows = frame(spark, ROWS)
    together, daily = built(spark, rows), built(spark, rows)
    assert changes(touched_days.refresh_touched_days(spark, rows, together)) == WANT
    for until in ("2024-05-11 12:00", "2024-05-12 13:00", "2024-05-14 12:00"):
        log = touched_days.refresh_touched_days(spark, rows, daily, until=t(until))
    assert changes(log) == WANT
    assert summary(spark, daily) == summary(spark, together) == spark_rows(summarize(rows))


def test_untouched_days_keep_their_files(spark):
    rows = frame(spark, ROWS)
    wh = built(spark, rows)
    files = lambda: {r[0] for r in spark.read.parquet(wh.daily_summary).filter("day = '2024-05-02'").select("_metadata.file_path").collect()}
    before = files()
    touched_days.refresh_touched_days(spark, rows, wh)
    assert files() == before


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_resumes_after_a_stop(spark, stop, monkeypatch):
    """A call notes its decision, replaces days, then notes its end; each may be where it stops."""
    rows, calls = frame(spark, ROWS), []
    wh = built(spark, rows)

    def stopping(work):
        def call(*args):
            calls.append(1)
            if len(calls) == stop:
                raise RuntimeError("stopped")
            return work(*args)
        return call

    with monkeypatch.context() as patched:
        patched.setattr(touched_days, "_note", stopping(touched_days._note))
        patched.setattr(touched_days.store, "swap_in", stopping(store.swap_in))
        with pytest.raises(RuntimeError):
            touched_days.refresh_touched_days(spark, rows, wh)
    assert changes(touched_days.refresh_touched_days(spark, rows, wh)) == WANT
    assert summary(spark, wh) == spark_rows(summarize(rows))


def test_nothing_arrived(spark):
    rows = frame(spark, ROWS[:3])
    wh = built(spark, rows)
    assert touched_days.refresh_touched_days(spark, rows, wh).count() == 0
    assert touched_days.refresh_touched_days(spark, rows.limit(0), wh).count() == 0

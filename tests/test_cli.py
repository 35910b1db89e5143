"""Command line parsing and the query it writes."""

from __future__ import annotations

import os

import pytest

from wattline.__main__ import NAMED_QUERIES, parse


def test_parse_nightly_and_query():
    a = parse(["nightly", "/wh", "--as-of", "2024-11-15T12:00:00+00:00", "--tz", "Europe/Amsterdam"])
    assert a.warehouse == "/wh" and a.as_of.tzinfo is not None and a.tz == "Europe/Amsterdam"
    b = parse(["query", "last_n_days", "/tables", "/out"])
    assert (b.name, b.tables, b.output) == ("last_n_days", "/tables", "/out")
    with pytest.raises(SystemExit):
        parse(["query", "no_such_query", "/t", "/o"])


def test_query_writes_parquet(spark, root_small):
    from wattline.session import new_work_dir
    out = os.path.join(new_work_dir(spark, "cli"), "out")
    NAMED_QUERIES["daily_summary"](spark, root_small).write.parquet(out)
    assert spark.read.parquet(out).count() > 0

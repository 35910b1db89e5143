"""Replica comparison queries against DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from wattline.plans import replication as q

CASES = [
    (q.rows_missing_on_replica, q.ROWS_MISSING_ON_REPLICA_SQL),
    (q.replica_conflicts, q.REPLICA_CONFLICTS_SQL),
    (q.resolve_conflicts, q.RESOLVE_CONFLICTS_SQL),
    (q.replica_diff_summary, q.REPLICA_DIFF_SUMMARY_SQL),
    (q.insertable_columns, q.INSERTABLE_COLUMNS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_matches_sql(spark, root_mid, root_odd, fn, sql, scale):
    root = root_mid if scale == "mid" else root_odd
    assert_same(fn(spark, root), duck_for(root), sql)


def test_diff_counts_add_up(spark, root_odd):
    s = q.replica_diff_summary(spark, root_odd)
    total = s.selectExpr("sum(only_source + only_replica + same + different)").first()[0]
    keys = (q.readings(spark, root_odd).unionByName(q.replica_readings(spark, root_odd))
            .filter("tm IS NOT NULL").select("meter_id", "tm").distinct().count())
    assert total == keys


def test_no_insertable_column_fails(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType())])
    with pytest.raises(ValueError):
        q.insertable_columns_of(spark, schema, schema, ("id",))


def test_policies(spark, root_small):
    from wattline.operators.replica import ReplicaConflict, resolve
    local, remote = q.readings(spark, root_small), q.replica_readings(spark, root_small)
    n = q.replica_conflicts(spark, root_small).count()
    assert n > 0
    assert {r.winner for r in resolve(local, remote, "keep_local").collect()} == {"local"}
    assert {r.winner for r in resolve(local, remote, "apply_remote").collect()} == {"remote"}
    assert resolve(local, remote, "last_update_wins").count() == n
    with pytest.raises(ReplicaConflict):
        resolve(local, remote, "fail")
    assert resolve(local, local, "fail").count() == 0


def test_fail_policy_job_writes_then_raises(spark, root_small):
    from wattline.operators.replica import ReplicaConflict
    from wattline.plans.jobs import check_replica_agreement
    from wattline.session import new_work_dir
    out = new_work_dir(spark, "conflicts")
    local, remote = q.readings(spark, root_small), q.replica_readings(spark, root_small)
    with pytest.raises(ReplicaConflict):
        check_replica_agreement(spark, local, remote, out)
    assert spark.read.parquet(out).count() == q.replica_conflicts(spark, root_small).count()


def test_target_decides_which_columns_a_sync_may_write(spark):
    from pyspark.sql import types as T
    source = T.StructType().add("tm", "long").add("id", "long").add("note", "string").add("pwr", "integer")
    target = (T.StructType().add("id", "long", True, {"generated": True}).add("pwr", "integer").add("tm", "long"))
    got = [(r.position, r.column_name, r.insertable) for r in q.insertable_columns_of(spark, source, target).collect()]
    assert got == [(1, "tm", True), (2, "id", False), (3, "note", False), (4, "pwr", True)]

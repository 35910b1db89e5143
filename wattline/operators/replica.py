"""Comparing and reconciling two copies of the readings table.

Rows are matched on ``(meter_id, tm)``; rows with NULL ``tm`` match nothing.
Each side is first reduced to one representative row per key (a rank over
the key), which leaves both sides hash-partitioned on the key, so the full
outer join that compares them needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.registers import (
    ROW_TIE_COLUMNS, TIE_COLUMNS, VALUE_COLUMNS, null_safe_differs,
)

KEY = ("meter_id", "tm")


def representative_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``(meter_id, tm)`` with non-NULL ``tm``: the earliest
    ``ingested_at``, then lowest ``id`` (NULL last), then lowest ``pwr``.

    Keys are nearly unique, so a map-side partial aggregate would shrink
    nothing; a rank over ``(meter_id, tm)`` shuffles each row once and
    leaves the result hash-partitioned on the key for the joins after it."""
    cols = [c for c in (cols or df.columns) if c not in KEY]
    order = [F.col(c).asc_nulls_last() for c in ROW_TIE_COLUMNS if c in df.columns]
    w = Window.partitionBy(*KEY).orderBy(*order)
    return (df.filter(F.col("tm").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .select(*KEY, *cols))


def missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows (non-NULL ``tm``) whose key the target lacks; repeats kept."""
    keys = target.filter(F.col("tm").isNotNull()).select(*KEY)
    return source.filter(F.col("tm").isNotNull()).join(keys, list(KEY), "left_anti")


def compare(local: DataFrame, remote: DataFrame, cols=VALUE_COLUMNS,
            extra: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """Key-level comparison: for each key on either side, the local and
    remote representatives as ``l_*`` and ``r_*`` columns plus ``side``
    ('source', 'replica' or 'both') and ``differs`` (NULL-safe)."""
    keep = list(dict.fromkeys([*cols, *extra]))
    left = representative_rows(local.select(*KEY, *_with_ties(local, keep)))
    right = representative_rows(remote.select(*KEY, *_with_ties(remote, keep)))
    left = left.select(*KEY, F.lit(True).alias("_in_l"), *[F.col(c).alias(f"l_{c}") for c in keep])
    right = right.select(*KEY, F.lit(True).alias("_in_r"), *[F.col(c).alias(f"r_{c}") for c in keep])
    both = left.join(right, list(KEY), "full_outer")
    side = (F.when(F.col("_in_l") & F.col("_in_r"), "both")
            .when(F.col("_in_l"), "source").otherwise("replica"))
    return (both.withColumn("side", side)
            .withColumn("differs", (F.col("side") == "both") & null_safe_differs("l_", "r_", cols))
            .drop("_in_l", "_in_r"))


def _with_ties(df: DataFrame, keep: list[str]) -> list[str]:
    """The kept columns plus those that settle a key's representative."""
    return list(dict.fromkeys([*keep, *[c for c in TIE_COLUMNS if c in df.columns]]))


def conflicts(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Keys on both sides whose values disagree, with both sides' ``pwr``,
    ``net`` and ``ingested_at``."""
    cmp = compare(local, remote)
    return cmp.filter(F.col("differs")).select(
        *KEY, F.col("l_pwr").alias("local_pwr"), F.col("r_pwr").alias("remote_pwr"),
        F.col("l_net").alias("local_net"), F.col("r_net").alias("remote_net"),
        F.col("l_ingested_at").alias("local_ingested_at"),
        F.col("r_ingested_at").alias("remote_ingested_at"))


class ReplicaConflict(RuntimeError):
    """Raised by the fail policy when the two nodes disagree on a key."""


POLICIES = ("fail", "keep_local", "apply_remote", "last_update_wins")


def resolve(local: DataFrame, remote: DataFrame, policy: str = "last_update_wins",
            cols=VALUE_COLUMNS) -> DataFrame:
    """For conflicting keys, the surviving row under ``policy``: keep the
    local row, apply the remote one, or let the later ``ingested_at`` win
    (ties stay local). The fail policy raises when any conflict exists."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    cmp = compare(local, remote).filter(F.col("differs"))
    if policy == "fail":
        if not cmp.isEmpty():
            raise ReplicaConflict("the nodes disagree on at least one key")
        policy = "keep_local"
    if policy == "keep_local":
        remote_wins = F.lit(False)
    elif policy == "apply_remote":
        remote_wins = F.lit(True)
    else:
        remote_wins = F.col("r_ingested_at") > F.col("l_ingested_at")
    pick = {c: F.when(remote_wins, F.col(f"r_{c}")).otherwise(F.col(f"l_{c}"))
            for c in (*cols, "ingested_at")}
    return cmp.select(*KEY, F.when(remote_wins, "remote").otherwise("local").alias("winner"),
                      *[pick[c].alias(c) for c in ("net", "pwr", "p1", "p2", "n1", "n2", "gas",
                                                   "ingested_at")])


def resolve_last_update_wins(local: DataFrame, remote: DataFrame) -> DataFrame:
    return resolve(local, remote, "last_update_wins")


def diff_summary(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Per meter: keys only on the source, only on the replica, on both
    alike, and on both with different values."""
    cmp = compare(local, remote, extra=())
    return cmp.groupBy("meter_id").agg(
        F.count(F.when(F.col("side") == "source", 1)).alias("only_source"),
        F.count(F.when(F.col("side") == "replica", 1)).alias("only_replica"),
        F.count(F.when((F.col("side") == "both") & ~F.col("differs"), 1)).alias("same"),
        F.count(F.when(F.col("differs"), 1)).alias("different"))

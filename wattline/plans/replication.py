"""Named queries comparing the source readings with the replica node."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattline.operators import replica
from wattline.plans.summaries import REPRESENTATIVE_READINGS_SQL
from wattline.sources.tables import readings, replica_readings, table_path

# Columns the replica table generates itself: an identity id and the uid
# derived from it.
REPLICA_GENERATED = ("id", "uid")


def rows_missing_on_replica(spark: SparkSession, root: str) -> DataFrame:
    """Source readings whose meter and time the replica lacks."""
    return replica.missing_rows(readings(spark, root), replica_readings(spark, root))


def replica_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose local and remote rows disagree (the fail policy's list)."""
    return replica.conflicts(readings(spark, root), replica_readings(spark, root))


def resolve_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Surviving row per conflicting key: last update wins, local on ties."""
    return replica.resolve_last_update_wins(readings(spark, root), replica_readings(spark, root))


def replica_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, keys only on one node, alike on both, or different."""
    return replica.diff_summary(readings(spark, root), replica_readings(spark, root))


def insertable_columns_of(spark: SparkSession, source_schema: T.StructType, target_schema: T.StructType,
                          generated: tuple[str, ...] = ()) -> DataFrame:
    """Which source columns a sync may write: those that the target has and
    does not generate itself. Generated columns are named by ``generated`` or
    marked in the target's field metadata with ``{"generated": true}``."""
    accepted = {f.name for f in target_schema if f.name not in generated and not f.metadata.get("generated", False)}
    rows = [(i + 1, f.name, f.name in accepted) for i, f in enumerate(source_schema.fields)]
    if not any(r[2] for r in rows):
        raise ValueError("the source has no column the target accepts")
    schema = "position int, column_name string, insertable boolean"
    return spark.createDataFrame(rows, schema)


def insertable_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of readings that a sync into the replica may write."""
    source, target = (spark.read.parquet(table_path(root, name)).schema for name in ("readings", "replica_readings"))
    return insertable_columns_of(spark, source, target, REPLICA_GENERATED)


# ---------------------------------------------------------------- SQL ----

ROWS_MISSING_ON_REPLICA_SQL = """
SELECT * FROM readings s
WHERE tm IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM replica_readings r WHERE r.meter_id = s.meter_id AND r.tm = s.tm)
"""

_REP_REMOTE = REPRESENTATIVE_READINGS_SQL.replace("FROM readings", "FROM replica_readings")

COMPARED_REPLICAS_SQL = f"""
WITH l AS ({REPRESENTATIVE_READINGS_SQL}), r AS ({_REP_REMOTE})
SELECT coalesce(l.meter_id, r.meter_id) AS meter_id, coalesce(l.tm, r.tm) AS tm,
  CASE WHEN l.tm IS NOT NULL AND r.tm IS NOT NULL THEN 'both'
       WHEN l.tm IS NOT NULL THEN 'source' ELSE 'replica' END AS side,
  (l.tm IS NOT NULL AND r.tm IS NOT NULL) AND (
    l.net IS DISTINCT FROM r.net OR l.pwr IS DISTINCT FROM r.pwr OR l.p1 IS DISTINCT FROM r.p1
    OR l.p2 IS DISTINCT FROM r.p2 OR l.n1 IS DISTINCT FROM r.n1 OR l.n2 IS DISTINCT FROM r.n2
    OR l.gas IS DISTINCT FROM r.gas) AS differs,
  l.pwr AS l_pwr, r.pwr AS r_pwr, l.net AS l_net, r.net AS r_net,
  l.ingested_at AS l_ing, r.ingested_at AS r_ing,
  l.p1 AS l_p1, r.p1 AS r_p1, l.p2 AS l_p2, r.p2 AS r_p2, l.n1 AS l_n1, r.n1 AS r_n1,
  l.n2 AS l_n2, r.n2 AS r_n2, l.gas AS l_gas, r.gas AS r_gas
FROM l FULL OUTER JOIN r ON l.meter_id = r.meter_id AND l.tm = r.tm
"""

REPLICA_CONFLICTS_SQL = f"""
SELECT meter_id, tm, l_pwr AS local_pwr, r_pwr AS remote_pwr, l_net AS local_net,
  r_net AS remote_net, l_ing AS local_ingested_at, r_ing AS remote_ingested_at
FROM ({COMPARED_REPLICAS_SQL}) WHERE differs
"""

RESOLVE_CONFLICTS_SQL = f"""
SELECT meter_id, tm, CASE WHEN r_ing > l_ing THEN 'remote' ELSE 'local' END AS winner,
  CASE WHEN r_ing > l_ing THEN r_net ELSE l_net END AS net,
  CASE WHEN r_ing > l_ing THEN r_pwr ELSE l_pwr END AS pwr,
  CASE WHEN r_ing > l_ing THEN r_p1 ELSE l_p1 END AS p1,
  CASE WHEN r_ing > l_ing THEN r_p2 ELSE l_p2 END AS p2,
  CASE WHEN r_ing > l_ing THEN r_n1 ELSE l_n1 END AS n1,
  CASE WHEN r_ing > l_ing THEN r_n2 ELSE l_n2 END AS n2,
  CASE WHEN r_ing > l_ing THEN r_gas ELSE l_gas END AS gas,
  CASE WHEN r_ing > l_ing THEN r_ing ELSE l_ing END AS ingested_at
FROM ({COMPARED_REPLICAS_SQL}) WHERE differs
"""

REPLICA_DIFF_SUMMARY_SQL = f"""
SELECT meter_id,
  count(*) FILTER (WHERE side = 'source') AS only_source,
  count(*) FILTER (WHERE side = 'replica') AS only_replica,
  count(*) FILTER (WHERE side = 'both' AND NOT differs) AS same,
  count(*) FILTER (WHERE differs) AS different
FROM ({COMPARED_REPLICAS_SQL}) GROUP BY meter_id
"""

INSERTABLE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
  column_name NOT IN ('id', 'uid') AS insertable
FROM (DESCRIBE SELECT * FROM readings)
"""

"""Stored tables: explicit schemas and readers.

Schemas are declared, never inferred, so a sparse or empty file still
yields the same columns and types. Readers take a folder (``root``) that
holds one ``<name>.parquet`` per table; on a cluster that is a shared path
and each table may be a directory of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattline.session import use_utc

REG = T.DecimalType(18, 3)


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# The readings table as the ingest job creates it, in column order.
READINGS_BASE = [
    ("meter_id", T.LongType()), ("tm", T.TimestampType()), ("net", REG),
    ("pwr", T.IntegerType()), ("ts0", T.LongType()), ("cs0", REG),
    ("ps0", T.IntegerType()), ("p1", REG), ("p2", REG), ("n1", REG),
    ("n2", REG), ("gas", REG), ("gts", T.LongType()), ("wtr", REG),
    ("wts", T.LongType()),
]
# Columns a keyed, replicated readings table adds: surrogate id, node-tagged
# uid, and the arrival time of the row.
READINGS_KEYED = [("id", T.LongType()), ("uid", T.StringType()),
                  ("ingested_at", T.TimestampType())]

READINGS_SCHEMA = _schema(READINGS_BASE + READINGS_KEYED)
READINGS_BASE_SCHEMA = _schema(READINGS_BASE)

METERS_SCHEMA = _schema([
    ("meter_id", T.LongType()), ("serial", T.StringType()), ("tz", T.StringType()),
    ("installed_at", T.TimestampType()), ("removed_at", T.TimestampType()),
    ("has_gas", T.BooleanType()), ("tariffs", T.IntegerType()),
    ("firmware", T.StringType()), ("label", T.StringType()),
])

PAYLOADS_SCHEMA = _schema([
    ("seq", T.LongType()), ("meter_id", T.LongType()),
    ("received_at", T.TimestampType()), ("status", T.IntegerType()),
    ("body", T.StringType()),
])

STATUS_EVENTS_SCHEMA = _schema([
    ("id", T.LongType()), ("created", T.TimestampType()),
    ("status_name", T.StringType()), ("type", T.StringType()),
])

INTERVAL_ENERGY_SCHEMA = _schema([
    ("meter_id", T.LongType()), ("tm", T.TimestampType()),
    ("kwh_import", REG), ("kwh_export", REG),
])

SCHEMAS: dict[str, T.StructType] = {
    "meters": METERS_SCHEMA,
    "readings": READINGS_SCHEMA,
    "replica_readings": READINGS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "status_events": STATUS_EVENTS_SCHEMA,
    "interval_energy": INTERVAL_ENERGY_SCHEMA,
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, dated: bool = False) -> DataFrame:
    """Read one stored table with its declared schema. ``dated`` marks a
    readings table laid out in ``tm_date=...`` folders (as compaction writes
    it); the partition column is then part of the schema so date filters
    prune folders."""
    use_utc(spark)
    schema = SCHEMAS[name]
    if dated:
        schema = T.StructType(schema.fields + [T.StructField("tm_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(table_path(root, name))


def readings(spark: SparkSession, root: str, dated: bool = False) -> DataFrame:
    return read_table(spark, root, "readings", dated)


def replica_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replica_readings")


def meters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meters")


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


def status_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_events")


def interval_energy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interval_energy")

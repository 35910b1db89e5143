"""A small table of every known meter, kept current with each ingest.

Panels show silent meters too. With this list they need not search all
readings for meter ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import use_utc
from wattline.sources import store

LIST_SCHEMA = "meter_id long, registered boolean, first_tm timestamp, last_tm timestamp"


def known_meters(readings: DataFrame, meters: DataFrame | None = None, listed: DataFrame | None = None) -> DataFrame:
    """One row per meter in any of the inputs: ``registered`` if it is in
    ``meters`` (or was, in ``listed``), and the earliest and latest ``tm``."""
    seen = (readings.groupBy("meter_id").agg(F.min("tm").alias("first_tm"), F.max("tm").alias("last_tm"))
            .withColumn("registered", F.lit(False)))
    if meters is not None:
        seen = seen.unionByName(meters.select("meter_id", F.lit(True).alias("registered")), allowMissingColumns=True)
    if listed is not None:
        seen = seen.unionByName(listed)
    return (seen.filter("meter_id IS NOT NULL").groupBy("meter_id")
            .agg(F.bool_or("registered").alias("registered"), F.min("first_tm").alias("first_tm"), F.max("last_tm").alias("last_tm")))


def read_meter_list(spark: SparkSession, path: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(LIST_SCHEMA).parquet(path)


def build_meter_list(spark: SparkSession, readings: DataFrame, meters: DataFrame, path: str) -> DataFrame:
    """Write the list anew from all readings and registered meters."""
    store.finish_swap(spark, path)
    store.swap_in(known_meters(readings, meters), path)
    return read_meter_list(spark, path)


def note_readings(spark: SparkSession, rows: DataFrame, path: str, meters: DataFrame | None = None) -> DataFrame:
    """Bring the list up to date with new readings (and newly registered
    meters); reads only these and the list. Noting rows again changes nothing."""
    store.finish_swap(spark, path)
    store.swap_in(known_meters(rows, meters, read_meter_list(spark, path)), path)
    return read_meter_list(spark, path)

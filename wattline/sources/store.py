"""Writing stored tables: create, append by name, overwrite partitions.

Tables are Parquet folders. Summary tables are partitioned by their bucket
column, so a refresh rewrites exactly the buckets it recomputed (dynamic
partition overwrite) and a reader of a few buckets prunes the rest.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.periods import DATE_PARTITION
from wattline.functions.registers import SUMMARY_REGISTERS
from wattline.session import use_utc
from wattline.sources.tables import REG


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> T.StructType:
    """Create an empty table with ``schema`` when ``path`` holds none; an
    existing table is never dropped or rewritten. Returns its schema."""
    use_utc(spark)
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path).schema if partition_by else spark.read.parquet(path).schema
    # Without rows a partitioned write leaves no file, so the first partition
    # gets an empty one that holds the schema.
    first = "".join(f"/{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by or [])
    stored = T.StructType([f for f in schema if f.name not in (partition_by or [])])
    spark.createDataFrame([], stored).write.mode("errorifexists").parquet(path + first)
    return schema


def describe_columns(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: ``position`` (from 1), ``column_name``, ``data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def align_to(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder and cast ``batch`` to ``schema`` by column name; columns the
    batch lacks become NULL. A column the table lacks is an error. What the
    schema declares of a column in its metadata is kept."""
    unknown = [c for c in batch.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the table: {', '.join(unknown)}")
    have = set(batch.columns)
    return batch.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name, metadata=f.metadata)
        for f in schema.fields])


def append_by_name(spark: SparkSession, batch: DataFrame, path: str,
                   dry_run: bool = False) -> DataFrame:
    """Append ``batch`` to the table at ``path`` matching columns by name.

    A table laid out by date gets each row in the folder of its UTC date.
    Unknown columns fail before anything is written. With ``dry_run`` the
    batch is fully processed (decoded, aligned, validated) by a no-op sink
    and the table is left unchanged. Returns the aligned batch."""
    schema = spark.read.parquet(path).schema
    dated = DATE_PARTITION in schema.fieldNames()
    aligned = align_to(batch, T.StructType([f for f in schema if f.name != DATE_PARTITION]))
    if dry_run:
        aligned.write.format("noop").mode("overwrite").save()
    elif dated:
        (clustered(aligned.withColumn(DATE_PARTITION, F.to_date("tm")), DATE_PARTITION, "meter_id", "tm")
         .write.mode("append").partitionBy(DATE_PARTITION).parquet(path))
    else:
        aligned.write.mode("append").parquet(path)
    return aligned


def summary_schema(bucket_col: str, ntz: bool, cols=SUMMARY_REGISTERS) -> T.StructType:
    fields = [T.StructField("meter_id", T.LongType()),
              T.StructField(bucket_col, T.TimestampNTZType() if ntz else T.TimestampType())]
    for c in cols:
        fields += [T.StructField(f"first_{c}", REG), T.StructField(f"last_{c}", REG)]
    return T.StructType(fields)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table partitioned by one of its columns, in schema order."""
    use_utc(spark)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def clustered(df: DataFrame, partition_col: str, *sort_cols: str) -> DataFrame:
    """Range-partition on the table's partition column before writing, so
    each partition folder gets a few large files instead of one file per
    task, with rows sorted for tight row-group statistics."""
    keys = [partition_col, *[c for c in sort_cols if c in df.columns]]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    (clustered(df, partition_col, "meter_id").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}_pending"


def swap_in(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace the partitions present in ``df`` (or a table without partitions)
    so that a stop at any moment loses nothing.

    The rows are first written whole beside the table. Only then are the old
    ones replaced, and last the copy is emptied. After a stop in between,
    :func:`finish_swap` puts the copy in place. ``df`` must not read ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(_pending(path))
    _put_in_place(df.sparkSession, path, partition_col)


def finish_swap(spark: SparkSession, path: str, partition_col: str | None = None) -> None:
    """Complete a replacement of ``path`` that was stopped; otherwise do nothing.
    To be called before the table is read for its next change."""
    if table_exists(spark, _pending(path)) and not spark.read.parquet(_pending(path)).isEmpty():
        _put_in_place(spark, path, partition_col)


def _put_in_place(spark: SparkSession, path: str, partition_col: str | None) -> None:
    whole = spark.read.parquet(_pending(path))
    if partition_col:
        overwrite_partitions(whole, path, partition_col)
    else:
        replace_table(whole, path)
    spark.createDataFrame([], whole.schema).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(_pending(path))


def empty_partitions(rows: DataFrame) -> None:
    """Take all rows out of the partitions whose files ``rows`` name in
    ``file_path``; no other partition is touched."""
    files = rows.select(F.regexp_replace("file_path", "/[^/]*$", "").alias("folder")).distinct()
    for r in files.collect():
        folder = unquote(r.folder)
        # An empty file keeps the folder readable.
        rows.sparkSession.read.parquet(folder).limit(0).write.mode("overwrite").parquet(folder)


def replace_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Drop whatever ``path`` held and write ``df`` in its place."""
    if partition_col:
        df = clustered(df, partition_col, "meter_id")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)

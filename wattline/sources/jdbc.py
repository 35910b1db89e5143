"""Reading and appending readings over JDBC (for tables kept in a database).

A whole table is read in parallel: the range of a numeric column is split
into ``num_partitions`` strides, each read by one task with a large fetch
size, so no single connection streams the table. Appends are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.session import use_utc


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    num_partitions: int, fetchsize: int = 10_000,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A database table as a DataFrame, read by ``num_partitions`` tasks."""
    use_utc(spark)
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(**props)
              .option("url", url)
              .option("query", f"SELECT MIN({partition_column}) AS lo, "
                               f"MAX({partition_column}) AS hi FROM {table}")
              .load().first())
    reader = (spark.read.format("jdbc").options(**props)
              .option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetchsize)))
    if bounds is not None and bounds[0] is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 10_000,
                properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table in batches (one transaction per task)."""
    (df.write.format("jdbc").options(**(properties or {}))
       .option("url", url).option("dbtable", table)
       .option("batchsize", str(batchsize)).mode("append").save())

"""Helpers on DataFrames: rows carried whole, order without a global sort,
and intermediate results kept in the shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of an order key; keys are whole numbers from 0 to 2**KEY_BITS - 1.
KEY_BITS = 52
#: Every group's key range is cut into 2**SLICE_BITS slices, each sorted by one task.
SLICE_BITS = 14


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(rows: DataFrame, **more: Column) -> DataFrame:
    """The whole row as one column `row`, so that no name can clash, and more columns."""
    return rows.select(F.struct(*[column(c) for c in rows.columns]).alias("row"),
                       *[v.alias(k) for k, v in more.items()])


def unpacked(rows: DataFrame, **more: Column) -> DataFrame:
    """The fields of `row`, then more columns; a field of the same name gives way."""
    new = {k.lower() for k in more}
    kept = [f for f in rows.schema["row"].dataType.names if f.lower() not in new]
    return rows.select(*[F.col("row").getField(f).alias(f) for f in kept],
                       *[v.alias(k) for k, v in more.items()])


def group_key(value: Column) -> Column:
    """A never-null text for a value, so that null is a group like any other."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("-"))


def shuffled_key(seed: int, *columns: Column) -> Column:
    """A seeded order key: the same rows get the same order in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - KEY_BITS)


def running_total(rows: DataFrame, group: str, key: str, size: str, before: str, total: str) -> DataFrame:
    """Add `before`, the sum of `size` over the rows ahead in the group's `key`
    order, and `total`, the group's sum.

    A group may hold most rows: its key range is cut into slices, each sorted
    on its own, and the slices' starts come from one small row per slice. The
    rows move once, and keep that partitioning in the join with the starts.
    """
    sliced = rows.withColumn("slice", F.shiftright(key, KEY_BITS - SLICE_BITS))
    ahead = (Window.unboundedPreceding, -1)
    of_group = Window.partitionBy(group)
    starts = (sliced.groupBy(group, "slice").agg(F.sum(size).alias("in_slice"))
              .select(group, "slice",
                      F.coalesce(F.sum("in_slice").over(of_group.orderBy("slice").rowsBetween(*ahead)),
                                 F.lit(0)).alias("slice_start"),
                      F.sum("in_slice").over(of_group).alias(total)))
    in_slice = Window.partitionBy(group, "slice").orderBy(key).rowsBetween(*ahead)
    return (sliced.withColumn("slice_before", F.coalesce(F.sum(size).over(in_slice), F.lit(0)))
            .join(starts, [group, "slice"])
            .withColumn(before, F.col("slice_start") + F.col("slice_before"))
            .drop("slice", "slice_start", "slice_before"))


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which all executors share.

    Only a session that runs in this one process may leave it unset.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not _one_process(spark):
                raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def kept(rows: DataFrame) -> DataFrame:
    """The rows, computed once and written to the shared folder, where they outlive any executor."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def in_slices(rows: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """Add `slice`: the rows in `key` order, cut into slices of about `most` rows, each in a task of its own.

    Up to 256 slices end at quantiles; more are cut evenly between these, which
    suits keys that have no large gaps.
    """
    needed = -(-rows.count() // most)
    cuts = min(256, max(1, needed))
    bounds = sorted({*rows.approxQuantile(key, [i / cuts for i in range(cuts + 1)], 0.25 / cuts)})
    if len(bounds) < 2:
        return rows.withColumn("slice", F.lit(0).cast("long"))
    steps, edges = -(-needed // cuts), F.array(*[F.lit(b) for b in bounds])
    at = F.least(F.lit(len(bounds) - 2), F.greatest(F.lit(0), F.size(F.filter(edges, lambda b: b <= F.col(key))) - 1))
    share = (F.col(key) - edges[F.col("slice")]) / (edges[F.col("slice") + 1] - edges[F.col("slice")])
    step = F.least(F.lit(steps - 1), F.greatest(F.lit(0), F.floor(share * steps)))
    return (rows.withColumn("slice", at).withColumn("slice", (F.col("slice") * steps + step).cast("long"))
            .repartition(max(1, needed), "slice"))


def with_next(sliced: DataFrame, key: str, ties: str, value: str) -> DataFrame:
    """Add `place`, a row's number in its slice, and `next`, the `value` of the
    row that follows in (key, ties) order; the first row follows the last.

    Rows move once, by slice. A slice's last row gets the head of the next
    slice, from a table with one row per slice. All columns take part in the
    search for heads, as Spark uses a shuffle again only if it has the same ones.
    """
    order = Window.partitionBy("slice").orderBy(key, ties)
    least = F.broadcast(sliced.groupBy("slice").agg(F.min(key).alias(key)))
    heads = sliced.join(least, ["slice", key]).groupBy("slice").agg(
        F.min_by(F.struct(value), F.struct(F.col(ties).alias("ties"), *[column(c) for c in sliced.columns if c != ties]))[value].alias("head"))
    slices = Window.partitionBy(F.lit(0)).orderBy("slice")
    after = heads.select("slice", F.coalesce(F.lead("head").over(slices), F.first("head").over(slices)).alias("head"))
    return (sliced.withColumn("place", F.row_number().over(order)).withColumn("next", F.lead(value).over(order))
            .join(after, "slice").withColumn("next", F.coalesce("next", "head")).drop("head"))

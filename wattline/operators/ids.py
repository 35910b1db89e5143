"""Dense surrogate ids without a global window.

Numbering rows ``start, start + 1, ...`` with ``row_number()`` over an
unpartitioned window would pull every row into one task. Instead the rows
are materialised (reliable checkpoint, so partition contents are stable
across retries), counted per partition, and each partition numbers its rows
from its own offset. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low bits


def with_dense_ids(df: DataFrame, start: int, col: str = "id", step: int = 1) -> DataFrame:
    """``df`` with ``col`` set to distinct ids ``start, start + step, ...``
    (``n`` of them). ``step=2`` gives one node odd and another even ids."""
    spark = df.sparkSession
    stable = df.checkpoint(eager=True)
    tagged = stable.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets = [0, *accumulate(c for _, c in counts)][:-1]
    table = spark.createDataFrame([(p, o) for (p, _), o in zip(counts, offsets)],
                                  "_pid int, _offset long")
    within = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = tagged.join(F.broadcast(table), "_pid")
    rest = [c for c in stable.columns if c != col]
    rank = F.col("_offset") + within
    return out.select(*rest, (F.lit(start) + rank * F.lit(step)).alias(col))


def derive_uid(df: DataFrame, prefix: str, id_col: str = "id", col: str = "uid") -> DataFrame:
    """Node-tagged id: ``prefix`` followed by the decimal id; NULL when the id is."""
    return df.withColumn(col, F.concat(F.lit(prefix), F.col(id_col).cast("string")))

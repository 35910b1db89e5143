"""Filling a new node's readings table, whose own schema says what it generates.

A column's metadata in the table declares that the table makes its values:
``identity`` for fresh ids, ``generated_as`` for an SQL expression over the
other columns. Parquet files keep these declarations with the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators import replica
from wattline.operators.ids import with_dense_ids
from wattline.plans.replication import insertable_columns_of
from wattline.session import checkpoint_root, use_utc
from wattline.sources import store


def declare(schema: T.StructType, identity: str | None = None, **generated_as: str) -> T.StructType:
    """``schema`` with an identity column and columns generated by SQL expressions."""
    unknown = {*generated_as, *([identity] if identity else [])} - {*schema.fieldNames()}
    if unknown:
        raise ValueError(f"columns not in the table: {', '.join(sorted(unknown))}")

    def metadata(name: str) -> dict:
        if name == identity:
            return {"generated": True, "identity": True}
        return {"generated": True, "generated_as": generated_as[name]} if name in generated_as else {}

    return T.StructType([T.StructField(f.name, f.dataType, f.nullable, metadata(f.name)) for f in schema])


def seed_node(spark: SparkSession, source: DataFrame, path: str) -> int:
    """Copy to the readings table at ``path`` one representative row for each
    ``(meter_id, tm)`` of ``source`` that it lacks, and return how many.

    Columns are matched by name. Those that the table generates are never
    copied: ids go on after its largest, expressions see the copied values and
    the new id. A source without a column to copy, or without the key, fails
    before anything is written. A second run copies nothing."""
    use_utc(spark)
    checkpoint_root(spark)
    target = spark.read.parquet(path)
    copied = [r.column_name for r in insertable_columns_of(spark, source.schema, target.schema).collect() if r.insertable]
    lacking = [c for c in replica.KEY if c not in copied]
    if lacking:
        raise ValueError(f"rows cannot be matched: {', '.join(lacking)} cannot be copied")
    rows = replica.representative_rows(replica.missing_rows(source, target)).select(*copied).checkpoint()
    made = rows
    for f in target.schema:
        if f.metadata.get("identity"):
            largest = target.agg(F.max(f.name)).first()[0] or 0
            made = with_dense_ids(made, largest + 1, f.name)
    made = made.select("*", *[F.expr(f.metadata["generated_as"]).alias(f.name) for f in target.schema if "generated_as" in f.metadata])
    store.append_by_name(spark, made, path)
    return rows.count()

"""Deal rows into shards that all hold the sources in the same proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.frames import KEY_BITS, column, group_key, packed, running_total, shuffled_key, unpacked


def shard(docs: DataFrame, shards: int, source: str = "source", shuffle_on: tuple[str, ...] = ("doc_id", "text"),
          seed: int = 29) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard).

    Rows are ranked in a seeded shuffle of their source; the rank as a share
    of the source's rows spreads every source evenly over one common order,
    which is cut into pieces whose lengths differ by one row at most. So each
    shard has each source's share of the rows, to within about one row.

    Columns named shard or slot are replaced. Null sources are one source;
    repeated rows are separate rows; with fewer rows than shards some shards
    stay empty, and an empty table gives an empty result. Rows alike in all
    `shuffle_on` columns are in arbitrary order among themselves.
    """
    rows = packed(docs, source_key=group_key(column(source)), one=F.lit(1), every=F.lit(0),
                  key=shuffled_key(seed, *[column(c) for c in shuffle_on]))
    ranked = running_total(rows, "source_key", "key", "one", "rank", "of_source")
    share = (F.col("rank") + 0.5) / F.col("of_source")
    spread = ranked.withColumn("key", F.floor(share * (1 << KEY_BITS)).cast("long"))
    placed = running_total(spread, "every", "key", "one", "place", "rows")
    number = F.expr(f"(place * {shards}L) div rows")
    start = F.expr(f"(((place * {shards}L) div rows) * rows + {shards - 1}L) div {shards}L")
    return unpacked(placed, shard=number.cast("int"), slot=(F.col("place") - start).cast("long"))

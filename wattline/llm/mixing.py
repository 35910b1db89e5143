"""Mix sources to target weights with weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.frames import column, group_key, packed, running_total, shuffled_key, unpacked

WORD = r"[^\x20\x09-\x0D]+"
#: No source gives more than this many times its words.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources by code point, null last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source_key") == "-", "source_key")
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def targets(sources: DataFrame) -> DataFrame:
    """Add `target`: the words each source gives to a mix as large as all sources.

    Targets are in proportion to `weight`, but stop at MOST_EPOCHS times the
    source's size; what a stopped source leaves is shared by the others. That
    is one common level, target = least(limit, level * weight), and the level
    follows from the running sums of limits in order of limit / weight. One
    row per source is all that this sorts.
    """
    limit = F.col("source_size") * MOST_EPOCHS
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy("stops_at", "source_key")
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("stops_at", limit / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("stops_at") * (1 + 1e-12),
                                              F.struct("stops_at", "level"))).over(everything)["level"])
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
            .drop("stops_at", "level"))


def plan_mix(docs: DataFrame, size: Column, source: str = "source", shuffle_on: tuple[str, ...] = ("doc_id", "text"),
             seed: int = 17, weights=cycling_weights) -> DataFrame:
    """Decide how many words of each document a mix of the sources takes.

    Each source's documents queue in a seeded shuffle, again from the start
    once all have gone. A document's virtual finish time is the source's words
    up to its end divided by the source's target. The targets add up to the
    budget, so the mix in finish order, cut at the budget, is what finishes by
    time 1; of the document that time 1 falls into it takes the first words,
    which brings every source to its target, to the word.

    Returns the rows of `docs` with size, source_size, target, taken (words,
    repeats counted) and finish (of the first copy; null where the target is
    0). Columns of those names are replaced. Null sources are one source.
    Documents of size 0 take nothing; an empty table gives an empty mix. Rows
    alike in all `shuffle_on` columns are in arbitrary order among themselves.
    """
    rows = packed(docs, source_key=group_key(column(source)), size=size.cast("long"),
                  key=shuffled_key(seed, *[column(c) for c in shuffle_on]))
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    shares = targets(weights(sizes)).select("source_key", "target")
    queued = running_total(rows, "source_key", "key", "size", "before", "source_size").join(shares, "source_key")
    left = F.floor("target") - F.col("before")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), left - epoch * F.col("source_size")))
                 for epoch in range(MOST_EPOCHS)), start=F.lit(0))
    finish = F.when(F.col("target") > 0, (F.col("before") + F.col("size")) / F.col("target"))
    return unpacked(queued, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                    taken=taken.cast("long"), finish=finish)


def mix(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus itself, in order of virtual finish time.

    The columns are those of `docs`. A document comes once for each time it is
    taken, always whole: the one that the budget ends in stays if at least half
    of it fits.
    Any prefix of the result holds the sources in about their proportions.
    """
    planned = plan_mix(docs.select(F.struct(*[column(c) for c in docs.columns]).alias("doc"),
                                   column(source).alias("source"), column(text).alias("text"),
                                   F.xxhash64(*[column(c) for c in (options.pop("shuffle_on", ("doc_id", text)))])
                                   .alias("shuffle")),
                       word_count(F.col("text")), shuffle_on=("shuffle",), **options)
    size, taken = F.col("size"), F.col("taken")
    copies = planned.where(taken > 0).select(
        "doc", "size", "target", "source_size", "finish",
        F.explode(F.transform(F.sequence(F.lit(0), F.floor((taken - 1) / size).cast("int")),
                              lambda i: F.struct(i.alias("epoch"), F.least(size, taken - i * size).alias("words"))))
        .alias("copy"))
    return (copies.where(2 * F.col("copy.words") >= size).withColumn("finish", F.col("finish") + F.col("copy.epoch") * F.col("source_size") / F.col("target"))
            .orderBy("finish")
            .select(*[F.col("doc").getField(c).alias(c) for c in docs.columns]))

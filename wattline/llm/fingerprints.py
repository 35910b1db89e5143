"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.frames import column, packed, unpacked

#: The standard error of a likeness is at most 1 / 16.
SAMPLES = 64
#: Draws that one row of the aggregation holds, few enough for compiled code.
AT_ONCE = 16
_SEED = 71


def term_weights(texts: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """(key..., term, a weight for each text column): how often each text of a row has each word.

    A text without words leaves a row with the term null and the weight 0. If
    `texts` is partitioned by any of the key columns, nothing moves.
    """
    words = texts.select(*key, F.posexplode(F.array(*columns)).alias("of", "text")).select(
        *key, "of", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    return words.groupBy(*key, F.when(F.col("word") != "", F.xxhash64("word")).alias("term")).agg(
        *[F.count_if((F.col("of") == i) & (F.col("word") != "")).alias(c) for i, c in enumerate(columns)])


def samples_of(terms: DataFrame, key: list[str], weights: list[str], samples: int = SAMPLES) -> DataFrame:
    """(key..., the winners of each weight column): one 32-bit number for each sample, null without weights.

    For each sample a term draws r and c from the gamma distribution of shape 2
    and b uniformly. They depend on the term only, so texts share them. The
    weight w then lies on the step t = floor(ln w / r + b), and the term with
    the least c * exp(-r * (t - b + 1)) wins with its step. Two weightings have
    equal winners with the probability of their generalised Jaccard similarity.
    """
    parts = -(-samples * len(weights) // AT_ONCE)
    each = -(-samples // parts)
    logs = terms.select(*key, "term", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                        *[F.log(w).alias(w) for w in weights])  # null for the weight 0
    half = lambda h, right: (F.shiftrightunsigned(h, 32) if right else h.bitwiseAND(F.lit(0xFFFFFFFF))) * 2.0 ** -32 + 2.0 ** -33
    draws = []
    for i in range(each):
        hashes = [F.xxhash64(F.lit(_SEED + 2 * i + j), "part", "term") for j in range(2)]
        r, c = (-F.log(half(h, False) * half(h, True)) for h in hashes)
        b = half(hashes[0].bitwiseXOR(hashes[1]), True)  # independent of r, and of c
        for w in weights:
            step = F.floor(F.col(w) / r + b)
            # The order of the values in the upper bits, the winner's number in the lower ones.
            value = ((F.log(c) - r * (step - b + 1) + 160) * 2.0 ** 23).cast("long")
            winner = F.xxhash64("term", step).bitwiseAND(F.lit(0xFFFFFFFF))
            draws.append(F.min(F.shiftleft(value, 32).bitwiseOR(winner)).alias(f"{w}{i}"))
    won = logs.groupBy(*key, "part").agg(*draws)
    marks = {w: F.when(F.col(f"{w}0").isNotNull(), F.array(*[(F.col(f"{w}{i}").bitwiseAND(F.lit(0xFFFFFFFF)) - (1 << 31)).cast("int") for i in range(each)]))
             for w in weights}
    if parts == 1:
        return won.select(*key, *[m.alias(w) for w, m in marks.items()])
    joined = won.select(*key, F.struct("part", *[m.alias(w) for w, m in marks.items()]).alias("won")).groupBy(*key).agg(
        F.sort_array(F.collect_list("won")).alias("won"))
    return joined.select(*key, *[F.when(F.col("won")[0][w].isNotNull(), F.slice(F.flatten(F.col("won")[w]), 1, samples)).alias(w) for w in weights])


def as_text(marks: Column) -> Column:
    """Eight hex digits for each sample; '' for a text without words."""
    return F.coalesce(F.array_join(F.transform(marks, lambda m: F.lower(F.lpad(F.hex(m.cast("long") + (1 << 31)), 8, "0"))), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, an estimate of generalised Jaccard similarity; texts without words are alike."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(equal / F.size(a).cast("double"))


def fingerprint(docs: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Add `fingerprint`, 8 hex digits per sample.

    Texts with the same words equally often have the same fingerprint; a null
    text, an empty one and one without words have ''. Repeated rows stay
    separate, and a column named fingerprint is replaced. The texts are
    fingerprinted once each, however often they occur.
    """
    rows = packed(docs, text=column(text)).withColumn("same", F.sha2(F.coalesce("text", F.lit("")), 256))
    terms = term_weights(rows.groupBy("same").agg(F.coalesce(F.first("text"), F.lit("")).alias("text")), ["same"], ["text"])
    marks = samples_of(terms, ["same"], ["text"], samples).withColumnRenamed("text", "marks")
    return unpacked(rows.join(marks, "same", "left"), fingerprint=as_text(F.col("marks")))

"""Fingerprints: likeness against generalised Jaccard similarity, and odd texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from wattline.llm import fingerprints, frames


def test_likeness_follows_jaccard_similarity(spark):
    random.seed(1)
    rows, want = [], {}
    for i in range(60):
        a = [random.choice("abcdefghij") * random.randint(1, 6) for _ in range(80)]
        b = a[:i] + [random.choice("klmnop") * 3 for _ in range(80 - i)]
        x, y = Counter(a), Counter(b)
        want[i] = sum((x & y).values()) / sum((x | y).values())
        rows += [(i, 0, " ".join(a)), (i, 1, "\n".join(b))]
    texts = spark.createDataFrame(rows, "i int, side int, text string")
    pairs = texts.groupBy("i").agg(*[F.max(F.when(F.col("side") == s, F.col("text"))).alias(c) for s, c in enumerate("ab")])
    marks = fingerprints.samples_of(fingerprints.term_weights(pairs, ["i"], ["a", "b"]), ["i"], ["a", "b"])
    got = marks.select("i", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert len(got) == 60
    assert abs(sum(r.near - want[r.i] for r in got)) / 60 < 0.03
    assert max(abs(r.near - want[r.i]) for r in got) < 0.3
    assert (sum((r.near - want[r.i]) ** 2 for r in got) / 60) ** 0.5 < 0.07


def test_odd_texts(spark):
    rows = [(1, "One two", 0), (2, "two\tOne ", 0), (3, None, 0), (4, "", 0), (5, " \n", 0), (6, "word " * 20000, 0), (6, "word " * 20000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = [r.fingerprint for r in sorted(fingerprints.fingerprint(docs).collect(), key=lambda r: r.doc_id)]
    assert got[0] == got[1] != "" and got[2:5] == [""] * 3 and got[5] == got[6] != got[0]
    assert fingerprints.fingerprint(docs.limit(0)).count() == 0


def test_next_row_across_slices(spark):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(200)], "key long, name string").repartition(7)
    got = frames.with_next(frames.in_slices(rows, "key", 10), "key", "name", "name").collect()
    assert len({r.slice for r in got}) > 8
    assert all(int(r.next) == (int(r.name) + 1) % 200 for r in got)


def test_finding_the_next_row_shuffles_the_values_once(spark, capsys):
    rows = frames.in_slices(spark.range(5000).selectExpr("id", "id as key", "cast(id as string) as text", "id + 1 as more"), "key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frames.with_next(rows, "key", "text", "text").explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    plan = capsys.readouterr().out
    moved = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "Reused" not in line]
    assert len(moved) == 2, plan  # the rows, and their slices and keys alone

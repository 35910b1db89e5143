"""Spelling variants: words one letter apart, each led to its most frequent form.

Two tries hold all words, one read forwards and one backwards. A word is a pair
of nodes at every place: what stands before and what stands after. Words that
agree in such a pair with one letter skipped, or with one letter more, differ
by exactly one insertion, deletion or replacement.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import CHUNK_BYTES, chunks
from wattline.llm.frames import column, kept

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words held by a task before it passes their counts on.
HELD_WORDS = 400_000
#: Node pairs of words handed on together.
PAIRS = 1 << 17
_PRIME, _BASE = (1 << 61) - 1, 0x1B873593CC9E2D51 % ((1 << 61) - 1)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in all texts, A-Z in lower case."""
    def count(batches):
        seen = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for part in chunks(batches, CHUNK_BYTES):
            for one in part.column("text").to_pylist():
                seen.update(LETTERS.findall((one or b"").lower().decode("utf-8", "replace")))
            if len(seen) > HELD_WORDS:
                yield rows()
                seen.clear()
        yield rows()

    return (docs.select(column(text).cast("binary").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def nodes(letters) -> list[int]:
    """The trie nodes on a word's path, the root first.

    A node's number follows from its parent's number and its letter, so all
    tasks number a trie alike without sharing it. Two nodes have one number
    with a chance of about 2**-61, and two pairs of nodes with its square.
    """
    return [*accumulate(letters, lambda node, letter: (node * _BASE + letter) % _PRIME, initial=1)]


def node_pairs(words: DataFrame) -> DataFrame:
    """(before, after, id, n, skips, last) over words (id, word, n).

    With `skips` one letter stands between the two nodes; `last` says that it
    is the last of its kind in a row, so that equal results of a deletion
    count once.
    """
    def pair(batches):
        columns = [[] for _ in range(6)]

        def rows():
            kinds = [pa.int64()] * 4 + [pa.bool_()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["before", "after", "id", "n", "skips", "last"])

        for batch in batches:
            for number, word, n in zip(*[c.to_pylist() for c in batch.columns]):
                codes = [*map(ord, word)]
                size, before, after = len(codes), nodes(codes), nodes(codes[::-1])[::-1]
                whole = size + 1
                for own, new in zip(columns, (
                        before + before[:-1], after + after[1:], [number] * (whole + size), [n] * (whole + size),
                        [False] * whole + [True] * size, [False] * whole + [a != b for a, b in zip(codes, [*codes[1:], None])])):
                    own += new
                if len(columns[0]) > PAIRS:
                    yield rows()
                    columns = [[] for _ in range(6)]
        yield rows()

    return words.select("id", "word", "n").mapInArrow(pair, "before long, after long, id long, n long, skips boolean, last boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many words are one letter away, and the most frequent of them.

    Words that share a pair of nodes differ only in the letter between them,
    so such a group is never larger than the alphabet, at any number of words.
    """
    member = F.struct((-F.col("n")).alias("less"), "id", "skips", "last")
    groups = (node_pairs(words).groupBy("before", "after").agg(F.sort_array(F.collect_list(member)).alias("members"))
              .where(F.size("members") > 1))

    def others(x):
        near = F.filter("members", lambda y: (x["id"] != y["id"]) & F.when(x["skips"] & y["skips"], True).otherwise(x["last"] | y["last"]))
        return F.struct(x["id"].alias("id"), F.size(near).alias("n_near"),
                        F.get(near, F.lit(0)).alias("best"))

    return (groups.select(F.inline(F.transform("members", others))).where("n_near > 0")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("best.less", "best.id"))["id"].alias("best")))


def spelling_variants(counts: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word over counts (word, n).

    Words have at least `letters` code points and `least` occurrences; rows of
    the same word are added up, and null words left out. A word's `form` is the
    most frequent word exactly one inserted, deleted or replaced letter away,
    the smaller one of equals, if it occurs at least `times` times as often
    (otherwise null). `root` is where the forms lead in the end, the word
    itself if nowhere. An empty table gives an empty result.
    """
    frequent = (counts.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                .where(F.col("n") >= least))
    # Numbers in code point order settle ties without moving the words.
    words = kept(frequent.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    near = near_words(words)
    best = words.select(F.col("id").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    linked = kept(words.join(near, "id", "left").join(best, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("best_n") >= times * F.col("n"), F.col(c)).alias(new)
          for c, new in (("best", "up"), ("best_word", "form"), ("best_n", "form_n"))]))
    roots = lead_to_roots(linked.where("up is not null").select("id", "up"))
    names = words.select(F.col("id").alias("up"), F.col("word").alias("root"))
    return (linked.drop("up").join(roots.join(names, "up").select("id", "root"), "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def lead_to_roots(links: DataFrame) -> DataFrame:
    """(id, up) with every `up` replaced by the last one that the links lead to.

    Each round doubles the steps taken; forms grow in frequency at each step,
    so chains are short and end.
    """
    while True:
        links = kept(links)
        further = links.select(F.col("id").alias("up"), F.col("up").alias("next"))
        ahead = links.join(further, "up", "left")
        if ahead.where("next is not null").isEmpty():
            return links
        links = ahead.select("id", F.coalesce("next", "up").alias("up"))

"""Spelling variants against a comparison of all pairs of made-up words."""

import random

from wattline.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(words):
    form, want = {}, {}
    for w, n in words.items():
        near = [u for u in words if one_apart(u, w)]
        best = min(near, key=lambda u: (-words[u], u), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
        want[w] = (form[w], len(near), form[w] and words[form[w]])

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, f, root(w), words[w], near, n) for w, (f, near, n) in want.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    random.seed(6)
    words = {"".join(random.choice("aabé") for _ in range(random.randint(6, 8))): 5 ** random.randint(1, 9) + random.randint(0, 1)
             for _ in range(700)}
    rows = [(w, n) for w, n in words.items()] + [("short", 1000), ("seldom", 4), (None, 9), ("aabbaabb" * 500, 30), ("aabbaabb" * 500 + "a", 6)]
    words |= {"aabbaabb" * 500: 30, "aabbaabb" * 500 + "a": 6}
    counts = spark.createDataFrame(rows, "word string, n long").union(spark.createDataFrame([("halfhalf", 3), ("halfhalf", 3)], "word string, n long"))
    words["halfhalf"] = 6
    got = spelling.spelling_variants(counts).collect()
    assert {tuple(r) for r in got} == by_hand(words) and len(got) == len(words)
    assert sum(r.root != (r.form or r.word) for r in got) > 5


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), ("Été ÉTÉ été-1x",), ("A" * 100_000,), ("naïve_NAïVE ×",)], "text string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {
        ("Été", 1), ("ÉtÉ", 1), ("été", 1), ("x", 1), ("a" * 100_000, 1), ("naïve", 2), ("×", 1)}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0

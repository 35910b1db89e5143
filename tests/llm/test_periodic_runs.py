"""Periodic runs against a search over all periods, on sequences made up here."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wattline.llm import periodic_runs as pr


def by_hand(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            size = i - start + period
            shorter = any(words[start:start + size - p] == words[start + p:start + size] for p in range(1, period))
            if i > start and size >= max(least, 2 * period) and not shorter:
                found.append((start, size, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=50))
def test_all_runs_of_small_alphabets(words):
    assert pr.runs_of(words, 2) == by_hand(words, 2)


def test_runs_lie_in_the_stretches_searched():
    random.seed(4)
    for _ in range(500):
        words = [random.randrange(40) for _ in range(random.randrange(120))]
        if words:
            start, period = random.randrange(len(words)), random.randint(1, 30)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words) if start + period < len(words) or i < start]
        assert pr.find_runs(np.array(words, np.uint64)) == by_hand(words, pr.LEAST_WORDS)


def test_odd_texts(spark):
    line = " ".join(f"w{i}" for i in range(30))
    rows = [(1, None, 1), (2, "", 1), (3, " \n ", 1), (4, "ha " * 11, 1), (5, "ha\t" * 12, 1), (6, f"{line}\n{line} end", 1),
            (7, f"{line} x {line}", 1), (8, "la la  lu " * 9000, 1), (8, "la la  lu " * 9000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in pr.mark_runs(docs).orderBy("doc_id").collect()]
    last = (8, [(0, 27000, 3)], "la la lu")
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], " ".join(["ha"] * 11)), (5, [(0, 12, 1)], "ha"),
                   (6, [(0, 60, 30)], f"{line} end"), (7, [], f"{line} x {line}"), last, last]
    assert pr.mark_runs(docs.limit(0)).count() == 0

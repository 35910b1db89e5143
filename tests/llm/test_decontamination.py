"""Benchmark passages found by the index against a search of every window."""

import random

import numpy as np

from wattline.llm import decontamination as d


def by_hand(text, items, window=d.WINDOW):
    text, hit, found = d.words(text), set(), set()
    for item, body in items:
        body = d.words(body)
        for i in range(max(1, len(body) - window + 1) if body else 0):
            part = body[i:i + window]
            for at in range(len(text) - len(part) + 1):
                if text[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(text), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    random.seed(3)
    for size in (1, 2, 5, 400):
        text = np.array([random.choice([1, 2, 3]) for _ in range(size)])
        patterns = np.array([[a, b] for a in range(1, 6) for b in range(1, 6)])
        which, position = d.FMIndex(text).search(patterns)
        want = [(i, at) for i, p in enumerate(patterns) for at in range(size - 1) if (text[at:at + 2] == p).all()]
        assert sorted(zip(which.tolist(), position.tolist())) == want


def test_passages_equal_a_plain_search(spark, monkeypatch):
    random.seed(5)
    vocabulary = ["The", "a", "CAT", "x1", "é", "dog", "sat"]
    line = lambda n: " ".join(random.choice(vocabulary) for _ in range(n))
    items = [(1, line(30)), (2, line(13)), (3, "only, four words here"), (4, ""), (5, None), (5, line(14)), (11, line(20))]
    texts = [None, "", "...", "Only four WORDS-here!", line(3000), items[0][1] * 2]
    for _, body in items[:2] + items[-2:]:
        texts += [line(40) + "\n" + body + ", " + line(9), body[3:], body.upper() + " end"]
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)] + [(0, texts[3], "kept", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    known = [(str(i), t.encode()) for i, t in items if t is not None]
    want = sorted((r[0], *by_hand((r[1] or "").encode(), known)) for r in rows)
    for most in (d.BLOCK_BYTES, 40):  # one pass, and several
        monkeypatch.setattr(d, "BLOCK_BYTES", most)
        found = d.find_passages(docs, benchmark).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == want
        for r in found:
            assert r.note == "kept"
            assert sum(len(d.words(r.text[s.start:s.end].encode())) for s in r.spans) == r.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.spans) for r in d.find_passages(docs, none).collect()] == [(2, 0, [])]
    assert d.find_passages(docs.limit(0), none).count() == 0

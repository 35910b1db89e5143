"""Groups of near duplicates against a comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from wattline.llm import near_duplicates as nd


def by_hand(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def head(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[head(i)] = head(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        lowest[head(i)] = min(doc, lowest.get(head(i), doc))
    return sorted((rows[i][0], len(sets[i]), lowest[head(i)]) for i in range(len(rows)))


def made_up_texts():
    random.seed(11)
    line = lambda n: [random.choice("abcdefghijklmnopqrstuvwxyz") + str(random.randint(0, 30)) for _ in range(n)]
    texts, passage = [None, "", " \n", "one two", "One TWO", "one two three four five"], line(45)
    for size in (8, 20, 60, 200):
        base = line(size)
        for _ in range(30):  # a chain of edits: its ends are far apart
            texts.append(" ".join(base))
            base = base[:]
            base[random.randrange(size)] = "edit" + str(random.random())
        start = line(size)
        for _ in range(30):  # edits of one text
            copy = start[:]
            for _ in range(max(1, size // 40)):
                copy[random.randrange(size)] = "edit" + str(random.random())
            texts.append("\t".join(copy))
    texts += [" ".join(line(random.randint(5, 30)) + passage) for _ in range(80)]
    texts += texts[10:20]
    random.shuffle(texts)
    return [(i * 3 % 1009, t) for i, t in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, component_id int")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect())
    assert got == by_hand(rows)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_parities_of_long_sets_tell_them_apart():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (9000, 8000, 40, 30)]
    near = np.append(sets[0][50:], np.uint64(1))
    pairs = [(sets[0], sets[1]), (sets[0], near), (sets[2], sets[3]), (sets[3], sets[3])]
    odd = nd.odd_cells(*[[nd.parity(p[i]) for p in pairs] for i in (0, 1)])
    differ = np.array([len(np.setxor1d(x, y)) for x, y in pairs])
    assert (odd <= differ).all() and odd[3] == 0
    assert odd[0] * 175 > 17000 * 25  # unrelated sets need no comparison of their texts


def test_edited_copies_of_one_text_are_not_held_against_each_other(spark, monkeypatch):
    rng, asked, checked = random.Random(5), [], nd.checked
    base = [f"word{i}" for i in range(60)]
    texts = [" ".join(base)]
    for i in range(300):  # each copy is near the text, but not near most other copies
        at = rng.randrange(5, 50)
        texts.append(" ".join([*base[:at], f"edit{i}", f"other{i}", *base[at + 2:]]))

    def counted(pairs, *others):
        asked.append(pairs.count())
        return checked(pairs, *others)

    monkeypatch.setattr(nd, "checked", counted)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in nd.near_duplicates(docs).collect()} == {0}
    assert sum(asked) < 10 * len(texts)


def test_copies_with_too_many_edits_to_link_make_few_pairs(spark, monkeypatch):
    rng, met, may_share = random.Random(6), spark.sparkContext.accumulator(0), nd.may_share
    base, texts = [f"word{i}" for i in range(150)], []
    for i in range(200):  # five edits far apart change 25 of 146 shingles
        copy = base[:]
        for part in range(5):
            copy[30 * part + rng.randrange(5, 25)] = f"edit{i}-{part}"
        texts.append(" ".join(copy))

    def count(one, other):
        met.add(1)
        return True

    monkeypatch.setattr(nd, "may_share", lambda x, y, *more: may_share(x, y, *more) & F.udf(count, "boolean")(f"{x}.node", f"{y}.node"))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect())
    assert got == by_hand([*enumerate(texts)])
    assert met.value < 50 * len(texts)

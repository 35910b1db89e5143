"""Mixes and shards against plain Python, on small made-up tables with odd rows."""

from collections import Counter, defaultdict

from wattline.llm import mixing, sharding

ROWS = [(i, "word " * (i % 7) + "x", ["a", "b", "c", None][min(3, i % 9)], 1) for i in range(300)]
ROWS += [(900, None, "a", 1), (901, "", "b", 1), (902, " \n", "e", 1), (903, "long " * 900, "c", 1)] + [(7, "same text", "d", 1)] * 5
FIELDS = "doc_id long, text string, source string, shard int"


def targets_by_hand(sizes):
    """Shares by weight; a source that has given three times its words leaves the rest to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 3 * sizes[s] < level * weight[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def test_every_source_reaches_its_target(spark):
    docs = spark.createDataFrame(ROWS, FIELDS)
    sizes = Counter()
    for _, text, source, _ in ROWS:
        sizes[source] += len((text or "").split())
    want = targets_by_hand(sizes)
    got = mixing.plan_mix(docs, mixing.word_count(docs.text)).collect()
    assert len(got) == len(ROWS)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) < 1 for s in sizes)


def test_mixed_documents_are_whole(spark):
    docs = spark.createDataFrame(ROWS, FIELDS)
    mixed = mixing.mix(docs)
    texts = {r[1] for r in ROWS}
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} <= texts
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_hold_the_same_mixture(spark):
    got = sharding.shard(spark.createDataFrame(ROWS, FIELDS), 8).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r[0], r[1] or "") for r in ROWS)
    rows, mixture = defaultdict(list), Counter()
    for r in got:
        rows[r.shard].append(r.slot)
        mixture[r.source, r.shard] += 1
    assert max(map(len, rows.values())) - min(map(len, rows.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in rows.values()) and set(rows) == set(range(8))
    for source in {r.source for r in got}:
        share = [mixture[source, s] for s in range(8)]
        assert max(share) - min(share) <= 2
    assert sharding.shard(spark.createDataFrame([], FIELDS), 8).count() == 0
    assert sorted(r.slot for r in sharding.shard(spark.createDataFrame(ROWS[:3], FIELDS), 8).collect()) == [0, 0, 0]

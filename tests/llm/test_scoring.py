"""Text probabilities: the word baseline by hand, the model against it, odd texts."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa

from wattline.llm import attention, queries, scoring


def test_baseline_equals_a_count_by_hand(spark, monkeypatch):
    texts = ["the cat sat", "The CAT", None, "", "a b é\tthe", "the " * 3000, "unseen words here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")],
                                 "doc_id long, text string, score string")
    learned = [(t or "").encode().lower().split() + [None] for t in texts[:6]]
    counts = Counter(w for t in learned for w in t)
    total, distinct = counts.total(), len(counts)
    for common in (scoring.COMMON_WORDS, 2):  # all counts broadcast, and most of them joined
        monkeypatch.setattr(scoring, "COMMON_WORDS", common)
        got = scoring.score_texts(docs, docs.where("doc_id between 1 and 5 or doc_id = 0").dropDuplicates(["doc_id"])).collect()
        assert len(got) == 8
        for r in got:
            own = (r.text or "").encode().lower().split() + [None]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
            want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
            assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
    assert scoring.score_texts(docs, docs.limit(0)).where("n_known = 0").count() == 8
    assert scoring.score_texts(docs.limit(0), docs).count() == 0


def test_probabilities_do_not_depend_on_neighbours_and_add_up():
    rng = np.random.default_rng(0)
    texts = [np.concatenate([[9], rng.integers(0, 9, n), [9]]) for n in (3, 70, 0, 200)]
    first, second = scoring.neighbours(texts)

    def near(place, places):
        table = np.zeros((10, 2 * places))
        np.add.at(table, (first, place[second]), 1)
        np.add.at(table, (second, places + place[first]), 1)
        return table

    classes = attention.make_classes(np.bincount(second, minlength=10), near, singles=4, clusters=2, rows=6)
    within = np.log(1 / np.bincount(classes.group, minlength=classes.groups)[classes.group])
    direct = np.log(rng.dirichlet(np.ones(classes.groups), classes.rows)).astype(np.float32)
    used = np.bincount(classes.group, minlength=classes.groups) > 0
    direct[:, ~used] = -1e9
    model = attention.Attention(classes, direct, within)
    model.train(texts)
    model.out[:, ~used] = 0
    together = model.log_probability(texts)
    assert np.allclose(together, [model.log_probability([t])[0] for t in texts], atol=1e-3)
    each = [model.log_probability([np.append(texts[1][:40], i)])[0] for i in range(10)]
    assert np.isclose(sum(10 ** (x - model.log_probability([texts[1][:40]])[0]) for x in each), 1, atol=1e-3)


def test_words_encoded_together_equal_each_on_its_own():
    # Made-up text with odd white space and broken UTF-8.
    texts = [None, b"", b" ", b"A  B\tc\x0bd\x1ce a", b"x\xc2\xa0 \xc2\xa0y \xc2\xa0 z", b"\xff\xe2\x82 \xe2\x82\xac\xe2 ok", b"It's 12,3"]
    bpe = scoring.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], scoring.RANKS))
    for part in (texts, texts[:4], texts[3:], []):
        found = bpe.streams(*scoring.words(pa.array(part, pa.binary())))
        want = [[bpe.end, *(i for w in (t or b"").lower().split() for i in bpe.bpe.encode_ordinary(" " + w.decode("utf-8", "replace"))), bpe.end]
                for t in part]
        assert [s.tolist() for s in found] == want


def test_attention_helps_on_held_out_documents(spark, data_root):
    found = queries.text_probabilities(spark, data_root("sf0.1")).where("held_out").groupBy().sum("score", "base_score").first()
    assert found[0] > 0.98 * found[1]


def test_rare_neighbours_are_learned_from_all_texts(spark, monkeypatch):
    docs = spark.range(6000).selectExpr("id", "if(id % 2000 = 7, 'the quartz violin', concat('the house and the garden ', id % 10)) as text")
    asked = spark.createDataFrame([(0, "the quartz violin"), (1, "the violin quartz")], "id long, text string")
    for common in (scoring.COMMON_PAIRS, 4):  # all counts of pairs broadcast, and most of them joined
        monkeypatch.setattr(scoring, "COMMON_PAIRS", common)
        score = {r.id: r.score for r in scoring.score_texts(asked, docs).collect()}
        assert score[0] > score[1] + 2


def test_weight_of_counts_is_learned_from_every_text(spark):
    docs = spark.range(30_000).selectExpr("id", """case id % 6000 when 7 then 'a quartz window'
        when 8 then concat('a velvet ', array('river', 'garden', 'morning', 'yellow', 'engine')[cast(id / 6000 as int)])
        else 'the house and the garden' end as text""")
    asked = spark.createDataFrame([(0, "a quartz house"), (1, "a velvet house")], "id long, text string")
    score = {r.id: r.score for r in scoring.score_texts(asked, docs).collect()}
    # In five texts of 30,000 one word always follows, in five others a different one each time.
    assert score[1] > score[0] + 2

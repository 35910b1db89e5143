"""Token ids against the library that defines them, and round trips."""

import random

import numpy as np
import tiktoken

from wattline.llm import byte_pairs as bp


def library():
    ranks = bp.byte_pairs(bp.ranks_file(None)).ranks
    return tiktoken.Encoding("own", pat_str=bp.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, data_root):
    random.seed(3)
    tokens = [t.decode("utf-8", "ignore") for t in bp.byte_pairs(bp.ranks_file(None)).tokens.values()]
    texts = ["", None, " ", "  two  spaces \n\n\t x", "I'll've'd", "<|endoftext|>", "\x1c\x1d a\x1fb", "　  x", "é" * 5000, "aab" * 30000, "²³ ½x"]
    texts += ["".join(random.choice(tokens) for _ in range(random.randint(1, 12))) for _ in range(2000)]
    texts += ["".join(random.choice("aabc  '\n") for _ in range(random.randint(1, 50))) for _ in range(2000)]
    texts += [r.text for r in spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet").collect()]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = bp.decode_ids(bp.encode_texts(docs)).orderBy("doc_id").collect()
    want = library()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == want.encode_ordinary(text or "") and row.n_tokens == len(ids)
        assert row.decoded == (text or "").encode()


def test_every_token_comes_from_merges():
    encoder = bp.byte_pairs(bp.ranks_file(None))
    assert len(encoder.halves) == sum(len(t) > 1 for t in encoder.tokens.values())


def test_clashing_names_and_empty_table(spark):
    docs = spark.createDataFrame([("a b", 1, "x"), ("a b", 1, "x")], "text string, ids int, N_Tokens string")
    got = bp.encode_texts(docs)
    assert got.columns == ["text", "ids", "n_tokens"] and [r.n_tokens for r in got.collect()] == [2, 2]
    assert bp.encode_texts(docs.limit(0)).count() == 0

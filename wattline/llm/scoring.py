"""Probability of texts under a language model learned from the corpus."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable
from copy import deepcopy
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.attention import Attention, make_classes
from wattline.llm.batches import CHUNK_BYTES, chunks
from wattline.llm.frames import column, kept

RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts are broadcast; the counts of all others are joined.
COMMON_WORDS = 1 << 19
#: Pairs of subwords whose counts are broadcast, at most; the counts of all others are joined.
COMMON_PAIRS = 1 << 21
#: Distinct words, and pairs of subwords, held by a task before it passes their counts or subwords on.
HELD_WORDS, HELD_PAIRS = 200_000, 1 << 20
END_WORD = b" "
#: Shares that counts may have beside attention.
SHARES = 1 / (1 + np.exp(-np.arange(-8, 8.5, 0.5)))


class Subwords(dict):
    """A number for each lower-case word met, and the subword ids behind it."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.opens = np.zeros(self.end, bool)
        self.opens[[i for subword, i in ranks.items() if subword.startswith(b" ")]] = True
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.starts = array("i", [self.end]), array("q", [0, 1])
        self[END_WORD] = 0

    def learn(self, new: list[bytes]) -> None:
        """Number the words; each is encoded with a space before it."""
        self.update(zip(new, range(len(self), len(self) + len(new))))
        joined = (b" " + b" ".join(new)).decode("utf-8", "replace")
        if re.search(r"[^\S ]", joined):  # Other white space could join the spaces between words.
            each = self.bpe.encode_ordinary_batch([" " + w.decode("utf-8", "replace") for w in new], num_threads=1)
            ids, size = np.concatenate(each), np.array([len(e) for e in each])
        else:
            ids = np.array(self.bpe.encode_ordinary(joined))
            size = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
        self.starts.frombytes((len(self.ids) + np.cumsum(size)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())

    def streams(self, distinct: list[bytes], place: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
        """Of each text, as `words` gives them: end mark, the words' subwords, end mark."""
        if len(self) > HELD_WORDS:
            self.forget()
        number = np.fromiter(map(self.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = len(self) + np.arange(len(new))
            self.learn([distinct[i] for i in new.tolist()])
        number = number[place]
        starts = np.array(self.starts)
        long = (starts[1:] - starts[:-1])[number]
        ends = np.cumsum(long)
        ids = np.array(self.ids)[np.repeat(starts[number] - ends + long, long) + np.arange(long.sum())]
        return np.split(ids, ends[np.cumsum(size)[:-1] - 1]) if len(size) else []


@cache
def subwords(path: str) -> Subwords:
    return Subwords(path)


def words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words between ASCII white space, A-Z in lower case, the first of them END_WORD.

    Also the place among these of every word, all texts in a row, each between
    two end marks; and how many words and marks each text has.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
    found, owner = parts.flatten().view(pa.binary()), pc.list_parent_indices(parts).to_numpy()
    real = pc.binary_length(found).to_numpy() > 0
    coded, owner = found.filter(pa.array(real)).dictionary_encode(), owner[real]
    place = np.zeros(len(owner) + 2 * len(texts), np.int64)
    place[np.arange(len(owner)) + 2 * owner + 1] = coded.indices.to_numpy() + 1
    return [END_WORD, *coded.dictionary.to_numpy(zero_copy_only=False).tolist()], place, np.bincount(owner, minlength=len(texts)) + 2


def neighbours(streams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every subword that another follows in its text, and the one that follows."""
    stream = np.concatenate([*streams, np.zeros(0, np.int64)]).astype(np.int64)
    inside = np.ones(max(0, len(stream) - 1), bool)
    inside[np.cumsum([len(s) for s in streams[:-1]], dtype=np.int64) - 1] = False
    return stream[:-1][inside], stream[1:][inside]


def corpus_counts(docs: DataFrame, text: str, path: str) -> DataFrame:
    """Counts over all texts: (word, -1, n), and ('', pair, n) for each subword and its next one.

    A pair is the first subword's id times the size of the vocabulary, plus the second's.
    """
    def count(batches):
        bpe, seen, pairs, held = subwords(path), Counter(), [], 0

        def word_rows():
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(np.full(len(seen), -1)),
                                               pa.array(list(seen.values()), pa.int64())], names=["word", "cell", "n"])

        def pair_rows():
            found, n = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]), return_counts=True)
            for at in range(0, len(found), 1 << 17):
                part = slice(at, at + (1 << 17))
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(b"", pa.binary()), len(found[part])), pa.array(found[part]),
                                                  pa.array(n[part])], names=["word", "cell", "n"])

        for part in chunks(batches, CHUNK_BYTES):
            distinct, place, size = words(part.column("text"))
            n = np.bincount(place, minlength=len(distinct))
            n[0] -= len(size)
            seen.update(dict(zip(distinct, n.tolist())))
            first, second = neighbours(bpe.streams(distinct, place, size))
            pairs.append(first * (bpe.end + 1) + second)
            held += len(first)
            if len(seen) > HELD_WORDS:
                yield word_rows()
                seen.clear()
            if held > HELD_PAIRS:
                yield from pair_rows()
                pairs, held = [], 0
        yield word_rows()
        yield from pair_rows()

    counted = (docs.select(column(text).cast("binary").alias("text"))
               .mapInArrow(count, "word binary, cell long, n long").groupBy("word", "cell").agg(F.sum("n").alias("n")))
    return kept(counted)


def table_of(pairs: DataFrame, vocabulary: int, size: int, cells: Callable) -> np.ndarray:
    """Sums over all pairs in a table of `size` cells; `cells` gives (cells, amounts) for first, second and n."""
    def place(batches):
        for batch in batches:
            pair, n = batch.column("cell").to_numpy(), batch.column("n").to_numpy()
            for at, amount in cells(pair // vocabulary, pair % vocabulary, n):
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(amount, pa.int64())], names=["cell", "n"])

    found = pairs.select("cell", "n").mapInArrow(place, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size, np.float32 if size > 1 << 22 else np.float64)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table


def fit(pairs: DataFrame, vocabulary: int) -> tuple[Attention, np.ndarray, np.ndarray]:
    """Classes and tables from the counts of all pairs; attention itself is not yet trained.

    Also returns how many subwords follow each subword, and how many different ones.
    """
    follow, seen, kinds = table_of(pairs, vocabulary, 3 * vocabulary, lambda first, second, n: (
        (first, n), (second + vocabulary, n), (first + 2 * vocabulary, np.ones_like(n)))).reshape(3, -1)
    classes = make_classes(seen, lambda place, places: table_of(
        pairs, vocabulary, 2 * places * vocabulary, lambda first, second, n: (
            (first * 2 * places + place[second], n), (second * 2 * places + places + place[first], n))).reshape(vocabulary, -1))
    row, group, groups = classes.row, classes.group, classes.groups
    cells = table_of(pairs, vocabulary, classes.rows * groups,
                     lambda first, second, n: ((row[first] * groups + group[second], n),)).reshape(-1, groups)
    overall = (cells.sum(0) + 0.5) / (cells.sum() + 0.5 * groups)
    direct = np.log((cells + 5 * overall) / (cells.sum(1, keepdims=True) + 5))
    ids = seen + 0.5
    within = np.log(ids / np.bincount(group, ids, groups)[group])
    return Attention(classes, direct.astype(np.float32), within), follow, kinds


def train_on_all(docs: DataFrame, text: str, path: str, model: Attention) -> DataFrame:
    """Every task trains attention on all its texts; the mean of their tables, by subwords read, is the result.

    Returns for each pair of subwords (cell, n, value): how often it occurs, and
    the sum of the logarithms of what attention expected before it learned from it.
    """
    shared, vocabulary = docs.sparkSession.sparkContext.broadcast(model), subwords(path).end + 1

    def rows(cell, n, value):
        for at in range(0, len(cell), 1 << 17):
            part = slice(at, at + (1 << 17))
            yield pa.RecordBatch.from_arrays([pa.array(cell[part]), pa.array(n[part]), pa.array(value[part])], names=["cell", "n", "value"])

    def pair_rows(pairs, logs):
        found, at, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        return rows(found, n, np.bincount(at, np.concatenate(logs), len(found)))

    def train(batches):
        own, read, held, pairs, logs = deepcopy(shared.value), 0, 0, [], []
        for part in chunks(batches, CHUNK_BYTES):
            streams = subwords(path).streams(*words(part.column("text")))
            logs.append(own.train(streams, epochs=1))
            first, second = neighbours(streams)
            pairs.append(first * vocabulary + second)
            read += len(first)
            held += len(first)
            if held > HELD_PAIRS:
                yield from pair_rows(pairs, logs)
                held, pairs, logs = 0, [], []
        if pairs:
            yield from pair_rows(pairs, logs)
        if read:
            # Cells below 0 are the entries of the tables.
            entries = np.concatenate([t.ravel() for t in own.trained()]).astype(float)
            yield from rows(-1 - np.arange(len(entries)), np.full(len(entries), read), entries * read)

    sums = kept(docs.select(column(text).cast("binary").alias("text")).mapInArrow(train, "cell long, n long, value double")
                .groupBy("cell").agg(F.sum("n").alias("n"), F.sum("value").alias("value")))
    mean = sums.where("cell < 0").select("cell", (F.col("value") / F.col("n")).alias("mean")).toArrow().sort_by([("cell", "descending")])
    if len(mean):
        own = model.trained()
        for table, part in zip(own, np.split(mean["mean"].to_numpy(), np.cumsum([t.size for t in own])[:-1])):
            table[:] = part.reshape(table.shape)
    return sums.where("cell >= 0")


def attention_weight(expected: DataFrame, follow: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """For each subword, how many followers attention's expectation stands for beside those counted.

    Subwords are alike if their followers occur equally often on average. Each
    such class takes, of SHARES, the share of the counts that suits all
    training texts best, every occurrence held against the others only.
    """
    alike = (2 * np.log2(np.maximum(follow, 1) / np.maximum(kinds, 1))).astype(int)
    size = alike.max() + 1

    def gains(batches):
        total = np.zeros((len(SHARES), size))
        for batch in batches:
            n, first = batch.column("n").to_numpy(), batch.column("cell").to_numpy() // len(follow)
            counted = (n - 1) / np.maximum(follow[first] - 1, 1)
            expectation = np.exp(batch.column("value").to_numpy() / n)
            for own, share in zip(total, SHARES):
                own += np.bincount(alike[first], n * np.log(share * counted + (1 - share) * expectation), size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "gain"])

    found = expected.mapInArrow(gains, "at long, gain double").groupBy("at").agg(F.sum("gain").alias("gain")).toArrow()
    total = np.zeros(len(SHARES) * size)
    total[found["at"].to_numpy()] = found["gain"].to_numpy()
    share = SHARES[total.reshape(-1, size).argmax(0)]
    return np.where(follow > 0, (1 / share[alike] - 1) * follow, 1.0)


def common_pairs(pairs: DataFrame) -> int:
    """The least count, a power of two, that at most COMMON_PAIRS pairs reach."""
    steps = pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("step")).count().orderBy(F.desc("step")).collect()
    least, held = (steps[0].step + 1 if steps else 0), 0
    for r in steps:
        held += r["count"]
        if held > COMMON_PAIRS:
            break
        least = r.step
    return 1 << least


def score_texts(docs: DataFrame, learn_from: DataFrame, text: str = "text", keep: list[str] | None = None,
                tokenizers: str | None = None) -> DataFrame:
    """Add `score`, the log10 probability of each text under a model learned
    from `learn_from`, and a word-frequency baseline to hold it against.

    The model reads lower-case words between ASCII white space as byte-level
    subwords and then the end of the text; each is predicted once. Its chance
    joins how often it followed the subword before it in all training texts
    with what attention expects from up to 63 subwords before it. All
    training texts also decide how much each of the two counts. `n_tokens` counts words and the end,
    `n_known` those seen in training, `train_tokens` all in training;
    `base_score` is the text's probability under add-one word frequencies. A null text is
    empty: its one token is the end. Rows come back one for one, repeated ones
    too; columns of the new names are replaced. With nothing to learn from,
    base_score is 0 and the model is close to uniform.

    `tokenizers` is the folder with the subword ranks, by default the one that
    TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    vocabulary = subwords(path).end + 1
    counts = corpus_counts(learn_from, text, path)
    pairs = counts.where("cell >= 0")
    model, follow, kinds = fit(pairs, vocabulary)
    weight = attention_weight(train_on_all(learn_from, text, path, model), follow, kinds)
    word_counts = counts.where("cell < 0").select("word", F.col("n").alias("seen"))
    total, distinct = word_counts.select(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    common = word_counts.where(F.col("seen") * COMMON_WORDS >= total).toArrow()
    least = common_pairs(pairs)
    often = pairs.where(F.col("n") >= least).select("cell", "n").toArrow().sort_by("cell")
    # The last entry is no pair, so that every search ends at an entry.
    often = np.append(often["cell"].to_numpy(), np.iinfo(np.int64).max), np.append(often["n"].to_numpy(), 0)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, common["word"].to_pylist(), common["seen"].to_numpy(), *often, follow, weight))
    rows = docs.select(F.struct(*[column(c) for c in keep or docs.columns]).alias("row"),
                       column(text).cast("binary").alias("text"), F.monotonically_increasing_id().alias("id"))

    def score(batches):
        model, known, seen, often, often_n, follow, weight = shared.value
        bpe, logs = subwords(path), dict(zip(known, np.log10(seen + 1.0).tolist()))
        for part in chunks(batches, CHUNK_BYTES):
            distinct, place, size = words(part.column("text"))
            streams = bpe.streams(distinct, place, size)
            first, second = neighbours(streams)
            pair, owner = first * vocabulary + second, np.repeat(np.arange(len(streams)), [len(s) - 1 for s in streams])
            expected = weight[first] * np.exp(model.log_probabilities(streams))
            met, own = np.unique(pair, return_inverse=True)
            at = np.searchsorted(often, met)
            n = np.where(often[at] == met, often_n[at], 0)[own]
            here = n > 0
            each = np.where(here, np.log10(n + expected), 0) - np.log10(follow[first] + weight[first])
            scores = np.bincount(owner, each, len(streams))
            far = np.flatnonzero(~here)
            log = np.fromiter(map(logs.get, distinct, repeat(np.nan)), float, len(distinct))
            # Every word, and the end mark after each text.
            word, text = np.delete(place, np.cumsum(size) - size), np.repeat(np.arange(len(size)), size - 1)
            log = log[word]
            known = ~np.isnan(log)
            n_known, base = np.bincount(text[known], minlength=len(size)), np.bincount(text[known], log[known], len(size))
            rare, n = np.unique(text[~known] * len(distinct) + word[~known], return_counts=True)
            own_ids = part.column("id").to_numpy()
            none = len(rare) + len(far)
            spread = pa.repeat(pa.scalar(b" ", pa.binary()), len(size))
            rare_words = pa.array(distinct, pa.binary()).take(pa.array(rare % len(distinct)))
            filled = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(none, kind)])
            # No word is a space: such keys spread the texts' own rows and match no count.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([own_ids, own_ids[rare // len(distinct)], own_ids[owner[far]]])),
                 pa.concat_arrays([spread, rare_words, pa.repeat(pa.scalar(b"", pa.binary()), len(far))]),
                 pa.array(np.concatenate([own_ids, np.full(len(rare), -1), pair[far]])),
                 pa.array(np.concatenate([np.zeros(len(size), np.int64), n, np.zeros(len(far), np.int64)])),
                 pa.concat_arrays([pa.nulls(len(size) + len(rare), pa.float64()), pa.array(expected[far])]),
                 filled(size - 1, pa.int64()), filled(n_known, pa.int64()), filled(base, pa.float64()), filled(scores, pa.float64()),
                 pa.concat_arrays([part.column("row"), pa.nulls(none, part.column("row").type)])],
                names=["id", "word", "cell", "n", "expected", "tokens", "known", "base", "score", "row"])

    kind = rows.select("row", "id").schema
    scored = rows.mapInArrow(score, "id long, word binary, cell long, n long, expected double, tokens long, "
                                    "known long, base double, score double, "
                                    f"row {kind['row'].dataType.simpleString()}")
    rare = counts.where(F.when(F.col("cell") < 0, F.col("n") * COMMON_WORDS < total).otherwise(F.col("n") < least)).select(
        "word", "cell", F.col("n").alias("seen"))
    seen = F.coalesce("seen", F.lit(0))
    own = F.struct("row", "tokens", "known", "base", "score")
    joined = (scored.join(rare, ["word", "cell"], "left").groupBy("id")
              .agg(F.first(F.when(F.col("tokens").isNotNull(), own), ignorenulls=True).alias("own"),
                   F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("known"),
                   F.sum(F.col("n") * F.log10(seen + 1)).alias("logs"),
                   F.coalesce(F.sum(F.log10(seen + F.col("expected"))), F.lit(0.0)).alias("pair_logs")))
    new = {"n_tokens": F.col("own.tokens"), "n_known": F.col("own.known") + F.col("known"),
           "train_tokens": F.lit(total).cast("long"),
           "base_score": F.col("own.base") + F.col("logs") - F.col("own.tokens") * float(np.log10(total + distinct + 1)),
           "score": F.col("own.score") + F.col("pair_logs")}
    names = [c for c in keep or docs.columns if c.lower() not in new]
    return joined.select(*[F.col("own.row").getField(c).alias(c) for c in names], *[v.alias(k) for k, v in new.items()])

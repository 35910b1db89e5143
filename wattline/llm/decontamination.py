"""Find benchmark passages in a corpus with an FM-index for each shard of it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import annotate
from wattline.llm.frames import column

WINDOW = 13
#: Bytes of text in a shard, which gets an index of its own.
SHARD_BYTES = 2 << 20
#: Bytes of benchmark text searched for in one pass over the corpus.
BLOCK_BYTES = 16 << 20
#: A suffix position is kept for every so many symbols of the text.
SAMPLED = 16

_KEPT = re.compile(rb"[0-9a-z\x80-\xff]")
_FOLD = bytes(c if _KEPT.match(bytes([c])) else 32 for c in bytes(range(256)).lower())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by prefix doubling; the last symbol is the one 0."""
    n, bits = len(text), max(1, int(text.max()).bit_length())
    length = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for i in range(length):
        key <<= bits
        key[:max(0, n - i)] |= text[i:]
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[:max(0, n - length)] += rank[length:] + 1
        length *= 2


class FMIndex:
    """Substring search over whole numbers from 1, for many patterns at once."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.is_sampled = order % SAMPLED == 0
        self.samples = order[self.is_sampled]
        self.sample_rank = np.cumsum(self.is_sampled) - 1
        self.levels = []  # of the wavelet matrix: shift, ones before each place, zeros in all
        rest = text[order - 1]
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            bit = rest >> shift & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((shift, ones, len(rest) - ones[-1]))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often the symbol stands before the place in the transformed text."""
        low = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            one = symbol >> shift & 1 == 1
            low, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, place))
        return place - low

    def step_back(self, place: np.ndarray) -> np.ndarray:
        """The place of the suffix that is one symbol longer."""
        low, symbol = np.zeros_like(place), np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            one = ones[place + 1] > ones[place]
            symbol |= one.astype(np.int64) << shift
            low, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, place))
        return self.first[symbol] + place - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the patterns (rows of one length): pattern numbers and text positions."""
        number = np.flatnonzero((patterns < len(self.first) - 1).all(1))
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self.first[-1])
        for symbol in patterns.T[::-1]:
            own = symbol[number]
            low, high = (self.first[own] + self.rank(own, x) for x in (low, high))
            number, low, high = (x[low < high] for x in (number, low, high))
        many = high - low
        place = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        position, steps = np.full(len(place), -1), 0
        open_ = np.arange(len(place))
        while len(open_):
            at = place[open_]
            found = self.is_sampled[at]
            position[open_[found]] = self.samples[self.sample_rank[at[found]]] + steps
            open_ = open_[~found]
            place[open_] = self.step_back(place[open_])
            steps += 1
        return np.repeat(number, many), position


class Phrases:
    """The windows of a block of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 2) for w in words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.by_length = {n: [p for p in owners if len(p) == n] for n in sorted({len(p) for p in owners})}
        self.owners = owners

    def find(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Over the texts' words, each text followed by a gap: where texts begin, which words lie in an
        occurrence, and each text's items.

        The index holds the stretches of benchmark words that are long enough
        for the shortest window; no occurrence lies outside them.
        """
        edges = np.cumsum([0, *[len(t) + 1 for t in texts]])
        covered, found = np.zeros(edges[-1] + 1, np.int64), [set() for _ in texts]
        ids = np.ones(edges[-1], np.int64)
        for start, text in zip(edges, texts):
            ids[start:start + len(text)] = np.fromiter(map(self.number.get, text, repeat(1)), np.int64, len(text))
        if self.by_length:
            turns = np.flatnonzero(np.diff(np.concatenate([[False], ids > 1, [False]])))
            starts, ends = turns[::2], turns[1::2]
            long = ends - starts >= min(self.by_length)
            size = ends[long] - starts[long] + 1  # with the gap after the stretch
            at = np.repeat(starts[long] - np.concatenate([[0], np.cumsum(size)[:-1]])[:len(size)], size) \
                + np.arange(size.sum())
            if len(at):
                index = FMIndex(ids[at])
                for length, patterns in self.by_length.items():
                    which, position = index.search(np.array(patterns))
                    np.add.at(covered, at[position], 1)
                    np.add.at(covered, at[position] + length, -1)
                    pairs = {*zip((np.searchsorted(edges, at[position], "right") - 1).tolist(), which.tolist())}
                    for text, pattern in pairs:
                        found[text] |= self.owners[patterns[pattern]]
        return edges, np.cumsum(covered[:-1]) > 0, found


def phrase_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of about BLOCK_BYTES, one block at least."""
    block, held = [], 0
    rows = benchmark.select(column(item_id).cast("string"), column(text).cast("binary")).where(column(text).isNotNull())
    for item, body in rows.toLocalIterator():
        if held > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((item or "", bytes(body)))
        held += len(body)
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add what each text shares with the benchmark: `n_words`, `n_hit` (words
    inside any occurrence of 13 consecutive words of an item; a shorter item
    counts as a whole), `items` (sorted as strings) and `spans` (merged
    stretches to remove, as first and end word and as code points).

    A null text or one without words has no words and no hits, as has every
    text if the benchmark is empty. Items without words never occur; rows of
    one item_id are one item; a null item_id is ''. Columns of the new names
    are replaced. A benchmark beyond BLOCK_BYTES takes further passes.
    """
    fields = ("n_words long, n_hit long, items array<string>, "
              "spans array<struct<first_word: int, end_word: int, start: int, end: int>>")
    context, kept = docs.sparkSession.sparkContext, keep or docs.columns
    blocks = list(phrase_blocks(benchmark, item_id, item_text))
    for number, block in enumerate(blocks):
        shared = context.broadcast(block)

        def work(texts, rows, shared=shared, later=number > 0):
            phrases = _phrases(shared)
            split = [words(t) for t in texts]
            edges, covered, items = phrases.find(split)
            if later:
                for i, (spans, earlier) in enumerate(zip(rows.field("spans").to_pylist(), rows.field("items").to_pylist())):
                    items[i].update(earlier)
                    for span in spans:
                        covered[edges[i] + span["first_word"]:edges[i] + span["end_word"]] = True
            hits = np.diff(np.concatenate([[0], np.cumsum(covered)])[edges])
            spans = [merged_spans(t, covered[a:b]) if n else [] for t, n, a, b in zip(texts, hits, edges, edges[1:])]
            return [len(t) for t in split], hits, [sorted(x) for x in items], spans

        last = [*dict.fromkeys([*kept, "spans", "items"] if number else kept)]
        docs = annotate(docs, text, fields, work, last if block is blocks[-1] else None, SHARD_BYTES)
    return docs


def _phrases(shared) -> Phrases:
    """The block's windows, built once in each Python process."""
    block = shared.value
    if _BUILT.get("block") is not block:
        _BUILT.update(block=block, phrases=Phrases(block))
    return _BUILT["phrases"]


_BUILT: dict = {}


def merged_spans(text: bytes, covered: np.ndarray) -> list[dict]:
    """Runs of covered words, with where they stand in the text."""
    at = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
    turns = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    return [{"first_word": a, "end_word": b, "start": at[a][0], "end": at[b - 1][1]}
            for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())]


def is_contaminated() -> Column:
    """Whether a twentieth of the words or more is benchmark text."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))

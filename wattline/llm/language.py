"""Language identification: naive Bayes over hashed character trigrams."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import CHUNK_BYTES, annotate, chunks
from wattline.llm.frames import column

BUCKETS = 1 << 16
#: The bucket in which a language's documents are counted.
DOCUMENTS = BUCKETS
UNKNOWN = "und"


@cache
def folding() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter or mark, else a space; whether it is a letter."""
    fold, letter = np.full(0x110000, 32, np.uint32), np.zeros(0x110000, bool)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            fold[code], letter[code] = ord(chr(code).lower()[0]), kind == "L"
    return fold, letter


def trigrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all trigrams around a letter, where each text's begin (and the end), and which texts have letters."""
    decoded = [(t or b"").decode("utf-8", "replace") for t in texts]
    codes = np.frombuffer(f"\n{'\n'.join(decoded)}\n".encode("utf-32-le"), np.uint32)
    fold, letter = folding()
    edges = np.cumsum([1, *[len(t) + 1 for t in decoded]])
    letters = np.concatenate([[0], np.cumsum(letter[codes])])
    folded = fold[codes]
    middle = np.flatnonzero(folded != 32)
    mixed = (folded[middle - 1] * np.uint32(0x9E3779B1) ^ folded[middle] * np.uint32(0x85EBCA77)
             ^ folded[middle + 1] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    has_letter = letters[edges[1:] - 1] > letters[edges[:-1]]
    return mixed >> np.uint32(16), np.searchsorted(middle, edges), has_letter


def trigram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Occurrences (lang, bucket, n) over all rows with a language, documents included."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part in chunks(batches, CHUNK_BYTES):
            buckets, edges, _ = trigrams(part.column("text").to_pylist())
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            for name in set(langs):
                rows = np.flatnonzero(langs == name)
                own = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                own[:BUCKETS] += np.bincount(np.concatenate([buckets[edges[i]:edges[i + 1]] for i in rows]),
                                             minlength=BUCKETS)
                own[DOCUMENTS] += len(rows)
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                                              pa.array(own[seen])], names=["lang", "bucket", "n"])

    labelled = docs.where(column(lang).isNotNull()).select(column(lang).alias("lang"),
                                                           column(text).cast("binary").alias("text"))
    return (labelled.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """The languages in order, and per language the log probability of each bucket, then of the language.

    Counts cover every labelled row. What reaches the driver is bounded by
    the number of languages times BUCKETS, whatever the rows.
    """
    counts = trigram_counts(docs, text, lang).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((len(langs), BUCKETS + 1))
    place = {name: i for i, name in enumerate(langs)}
    table[[place[x] for x in counts["lang"].to_pylist()], counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    grams = table[:, :BUCKETS] + smoothing
    model = np.log(np.hstack([grams / grams.sum(1, keepdims=True), table[:, BUCKETS:] / max(1, table[:, BUCKETS].sum())]))
    return langs, model.astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score`, the posterior probability of that language.

    A null text, a text without any letter, or a model without languages gives
    'und' and score 0. Of equally likely languages the first by name wins.
    Texts are read whole, in any length; columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts, _):
        langs, weights = shared.value
        buckets, edges, has_letter = trigrams(texts)
        known = has_letter & (len(langs) > 0)
        if not langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        joint = np.empty((len(langs), len(texts)))
        for row, of_lang in zip(joint, weights):
            sums = np.concatenate([[0.0], np.cumsum(of_lang[buckets], dtype=np.float64)])[edges]
            row[:] = np.diff(sums) + of_lang[DOCUMENTS]
        best = joint.argmax(0)
        score = 1 / np.exp(joint - joint.max(0)).sum(0)
        return ([langs[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0))

    return annotate(docs, text, "lang_pred string, score double", work, keep)

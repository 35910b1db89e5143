"""Toxicity scores from weak supervision: voters, a label model, a linear classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import CHUNK_BYTES, annotate, chunks
from wattline.llm.decontamination import words
from wattline.llm.frames import column

#: The models are fitted on at most about this many labelled rows.
SAMPLE_ROWS = 20_000
#: How often given labels are right; the label model takes it as known.
LABEL_ACCURACY = 0.999
#: Least G statistic of a term's tie to the label; 20 is met by chance once in 100,000 terms.
LEAST_TIE = 20.0
#: Bytes of a word that count as its stem.
STEMS = (4, 5, 6, 7, 8)
TIERS = 3
#: Patterns that may come with insults: second person, shouting, masked letters.
SECOND_PERSON = frozenset(b"you your du dein tu ton vous usted".split())
PATTERNS = (
    lambda text, own: not own.isdisjoint(SECOND_PERSON),
    lambda text, own: text.count(b"!") >= 3,
    lambda text, own: b"***" in text or b"@#" in text,
)


def terms(own: set[bytes]) -> set[bytes]:
    """A text's words, each closed by a space, and the stems of longer words."""
    return {w + b" " for w in own} | {w[:n] for n in STEMS for w in own if len(w) > n}


def term_ties(marked: DataFrame) -> DataFrame:
    """How strongly each term tends to toxic rows (G statistic), over rows (text, toxic)."""
    def count(batches):
        for part in chunks(batches, CHUNK_BYTES):
            seen: dict[bytes, list[int]] = {}
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                for term in terms({*words(text)}):
                    seen.setdefault(term, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.binary()), pa.array([c for c, _ in seen.values()], pa.int64()),
                 pa.array([t for _, t in seen.values()], pa.int64())], names=["term", "clean", "toxic"])

    counts = (marked.mapInArrow(count, "term binary, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    all_toxic, rows = marked.select(F.sum("toxic"), F.count("*")).first()
    share = (all_toxic or 0) / max(1, rows)
    both = F.col("clean") + F.col("toxic")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    tie = 2 * (part(F.col("toxic"), both * share) + part(F.col("clean"), both * (1 - share)))
    return counts.where(F.col("toxic") > both * share).select("term", tie.alias("tie"))


@dataclass
class Voters:
    """Lexicons of words and stems, by kind and strength, and the patterns."""

    number: dict[bytes, int]

    def __post_init__(self):
        self.heads = {t.rstrip(b" ")[:STEMS[0]] for t in self.number}
        kinds = [0 if t.endswith(b" ") else len(t) - STEMS[0] + 1 for t in self.number]
        self.lexicon = np.array([k * TIERS + i * TIERS // len(kinds) for i, k in enumerate(kinds)], int)
        self.lexicons = TIERS * (len(STEMS) + 1)

    def features(self, text: bytes | None) -> tuple[list[int], list[bool]]:
        """Numbers of the terms in a text, and what the patterns vote."""
        own = {*words(text)}
        near = {w for w in own if w[:STEMS[0]] in self.heads}
        return [self.number[t] for t in terms(near) if t in self.number], [p(text or b"", own) for p in PATTERNS]

    def votes(self, rows: list[tuple[list[int], list[bool]]]) -> np.ndarray:
        """The votes of lexicons and patterns, one row for each text's features."""
        votes = np.zeros((len(rows), self.lexicons + len(PATTERNS)), np.float32)
        for i, (found, patterns) in enumerate(rows):
            votes[i, self.lexicon[found]] = 1
            votes[i, self.lexicons:] = patterns
        return votes

    def signs(self, rows: list[tuple[list[int], list[bool]]]) -> tuple[np.ndarray, np.ndarray]:
        """(text, sign) for all that holds of a text: the votes cast, the terms present, and one sign of every text."""
        text, vote = np.nonzero(self.votes(rows))
        size = [len(found) for found, _ in rows]
        first = self.lexicons + len(PATTERNS)
        terms = np.fromiter((t for found, _ in rows for t in found), np.int64, sum(size))
        every = np.arange(len(rows))
        return (np.concatenate([text, np.repeat(every, size), every]),
                np.concatenate([vote, terms + first, np.full(len(rows), self.n_signs - 1)]))

    @property
    def n_signs(self) -> int:
        return self.lexicons + len(PATTERNS) + len(self.number) + 1


def label_posterior(votes: np.ndarray, given: np.ndarray, accuracy: float = LABEL_ACCURACY, rounds: int = 25) -> np.ndarray:
    """P(toxic | votes, given label) under a generative model fitted by expectation maximisation.

    Given the class, each voter depends on the voter it is most correlated
    with (a tree), so lexicons that repeat each other do not count twice. The
    `given` label of a row is one more voter, right in a share `accuracy` of
    all rows, so only strong votes against it change it.
    """
    voters = votes.shape[1]
    cells = votes.astype(int)
    toxic = given > 0.5
    centred = votes.astype(float)
    for side in (toxic, ~toxic):
        centred[side] -= centred[side].mean(0) if side.any() else 0
    size = np.sqrt((centred ** 2).sum(0)) + 1e-9
    linked = np.abs(centred.T @ centred / np.outer(size, size))
    parent, inside = np.full(voters, -1), [0]
    while len(inside) < voters:
        out = np.setdiff1d(np.arange(voters), inside)
        best = np.unravel_index(linked[np.ix_(out, inside)].argmax(), (len(out), len(inside)))
        parent[out[best[0]]] = inside[best[1]]
        inside.append(int(out[best[0]]))
    posterior = given.astype(float)
    for _ in range(rounds):
        joint = np.zeros((len(votes), 2))
        for side, weight in enumerate((1 - posterior, posterior)):
            joint[:, side] = np.log((weight.sum() + 1) / (len(votes) + 2))
            joint[:, side] += np.log(np.where(toxic == side, accuracy, 1 - accuracy))
            for voter in range(voters):
                given = cells[:, parent[voter]] if parent[voter] >= 0 else np.zeros(len(votes), int)
                table = np.bincount(given * 2 + cells[:, voter], weights=weight, minlength=4).reshape(2, 2) + 0.5
                joint[:, side] += np.log(table / table.sum(1, keepdims=True))[given, cells[:, voter]]
        posterior = 1 / (1 + np.exp(np.clip(joint[:, 0] - joint[:, 1], -50, 50)))
    return posterior


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(text: np.ndarray, sign: np.ndarray, signs: int, target: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last sign is the intercept.

    Each step is solved by conjugate gradients on the list of signs, so memory
    grows with what the texts hold, not with texts times signs.
    """
    penalty = np.full(signs, ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(signs)
    of_texts = lambda w: np.bincount(text, w[sign], len(target))
    of_signs = lambda t: np.bincount(sign, t[text], signs)
    for _ in range(rounds):
        p = logistic(of_texts(weights))
        curve = p * (1 - p)
        rest = of_signs(p - target) + penalty * weights
        scale = 1 / (of_signs(curve) + penalty)
        step, way, size = np.zeros(signs), scale * rest, rest @ (scale * rest)
        enough = 1e-10 * size
        for _ in range(200):
            if size <= enough:
                break
            bent = of_signs(curve * of_texts(way)) + penalty * way
            far = size / (way @ bent)
            step += far * way
            rest = rest - far * bent
            size, before = rest @ (scale * rest), size
            way = scale * rest + size / before * way
        weights -= step
    return weights


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
          toxic: str = "toxic") -> tuple[Voters, np.ndarray]:
    """Fit voters, label model and classifier on the labelled documents.

    A seeded sample of at most about SAMPLE_ROWS labelled rows is used; the
    given label is one more voter, which the label model weighs like the rest.
    Ids that are labelled twice count as toxic if any label says so.
    """
    each = (labels.where(column(doc_id).isNotNull() & column(toxic).isNotNull())
            .groupBy(column(doc_id).alias("labelled_id")).agg(F.max(column(toxic)).cast("int").alias("toxic")))
    share = min(1.0, SAMPLE_ROWS / max(1, each.count()))
    sample = each.where(F.abs(F.xxhash64(F.lit(5), "labelled_id") % 1_000_000) < share * 1_000_000)
    marked = docs.join(F.broadcast(sample), column(doc_id) == F.col("labelled_id")).select(
        column(text).cast("binary").alias("text"), F.col("toxic"))
    strongest = term_ties(marked).where(F.col("tie") >= LEAST_TIE).orderBy(F.desc("tie"), "term")
    voters = Voters({bytes(r.term): i for i, r in enumerate(strongest.collect())})

    def look(texts, _):
        return zip(*[voters.features(t) for t in texts], strict=True)

    seen = annotate(marked, "text", "terms array<int>, patterns array<boolean>", look, ["toxic"]).collect()
    rows = [(r.terms, r.patterns) for r in seen]
    if not rows:
        return voters, np.append(np.zeros(voters.n_signs - 1), -30.0)
    posterior = label_posterior(voters.votes(rows), np.array([r.toxic for r in seen], np.float32))
    return voters, fit_linear(*voters.signs(rows), voters.n_signs, posterior)


def score(docs: DataFrame, model: tuple[Voters, np.ndarray], text: str = "text", threshold: float = 0.3,
          keep: list[str] | None = None) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from the threshold on).

    Texts are read whole. A null or empty text gets the score of a text
    without any lexicon term; columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts, _):
        voters, weights = shared.value
        text, sign = voters.signs([voters.features(t) for t in texts])
        p = logistic(np.bincount(text, weights[sign], len(texts)))
        return p, (p >= threshold).astype(int)

    return annotate(docs, text, "score double, predicted int", work, keep)

"""A small causal self-attention model over subword ids, in numpy.

Subwords fall into classes. The model gives each next class a probability from
the current subword (a table of counts) and from what attention gathers in the
subwords before it; the share of a subword within its class comes from counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

BLOCK = 32  # subwords scored together
CONTEXT = 2 * BLOCK  # subwords that they see, themselves included
WIDTH = 16
BATCH = 32  # blocks worked on at once, few enough to stay in the cache
#: Places before each query's own, for each key of a block; keys after it are masked.
DISTANCE = np.arange(BLOCK, CONTEXT)[:, None] - np.arange(CONTEXT)


@dataclass
class Classes:
    """Input row and output class of every subword id."""

    row: np.ndarray
    group: np.ndarray
    rows: int
    groups: int


def make_classes(seen: np.ndarray, neighbours: Callable[[np.ndarray, int], np.ndarray], singles: int = 192,
                 clusters: int = 62, rows: int = 2048) -> Classes:
    """Frequent subwords get a class each; others are clustered by their neighbours.

    `seen` counts every subword. `neighbours` gets a place for every subword
    and the number of places, and returns for every subword how often each
    place comes after it and then how often before it.
    """
    vocabulary = len(seen)
    order = np.argsort(-seen, kind="stable")
    common, rest = order[:singles], order[singles:]
    rest = rest[seen[rest] > 0]
    group = np.where(np.arange(vocabulary) % 2, singles, singles + 1)
    group[common] = np.arange(singles)
    if len(rest):
        place = np.full(vocabulary, singles)
        place[common] = np.arange(singles)
        near = neighbours(place, singles + 1)[rest]
        near = np.sqrt(near / near.sum(1, keepdims=True))
        centres = near[np.linspace(0, len(rest) - 1, clusters).astype(int)]
        for _ in range(8):
            best = (near @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)
            for i in range(clusters):
                if (best == i).any():
                    centres[i] = near[best == i].mean(0)
        group[rest] = singles + 2 + best
    groups = singles + 2 + clusters
    row = rows + group
    row[order[:rows]] = np.arange(min(rows, vocabulary))
    return Classes(row, group, rows + groups, groups)


@dataclass
class Attention:
    """`direct`: log odds of each class after a row. The other tables are trained."""

    classes: Classes
    direct: np.ndarray
    within: np.ndarray
    query: np.ndarray = field(init=False)

    def __post_init__(self):
        random = np.random.default_rng(0)
        size = (self.classes.rows, WIDTH)
        self.query, self.key, self.value = (random.normal(0, s, size).astype(np.float32) for s in (0.1, 0.1, 0.3))
        self.out = np.zeros((WIDTH, self.classes.groups), np.float32)
        self.near = np.zeros(CONTEXT, np.float32)
        self.moments, self.steps = [(np.zeros_like(t), np.zeros_like(t)) for t in self.trained()], 0

    def trained(self) -> list[np.ndarray]:
        return [self.query, self.key, self.value, self.out, self.near]

    def forward(self, blocks: np.ndarray, first: np.ndarray):
        """Rows seen (blocks x CONTEXT), and which blocks are a text's first, to class log odds."""
        query, key, value = (t.take(rows, 0) for t, rows in
                             ((self.query, blocks[:, BLOCK:]), (self.key, blocks), (self.value, blocks)))
        odds = query @ key.transpose(0, 2, 1)
        odds += np.where(DISTANCE >= 0, self.near[np.abs(DISTANCE)], np.float32(-1e9))
        odds[first, :, :BLOCK] = -1e9
        weight = np.exp(odds, out=odds)
        total = weight @ np.ones((CONTEXT, 1), np.float32)
        gathered = (weight @ value) / total
        classes = gathered.reshape(-1, WIDTH) @ self.out
        classes += self.direct.take(blocks[:, BLOCK:].ravel(), 0)
        return classes, (query, key, value, weight, total, gathered)

    def train(self, texts: list[np.ndarray], epochs: int = 2, rate: float = 0.01) -> np.ndarray:
        """Adam on the class log likelihood of the texts; a further call goes on from where the last one ended.

        Returns what `log_probabilities` would, of each subword just before it was last learned from.
        """
        blocks, first, target, real = cut_blocks(texts, self.classes)
        tables = self.trained()
        random, each = np.random.default_rng(1), np.empty(target.shape)
        for _ in range(epochs):
            for part in np.array_split(random.permutation(len(blocks)), max(1, len(blocks) // (4 * BATCH))):
                self.steps += 1
                goal = target[part].ravel()
                slopes, found = self.slopes(blocks[part], first[part], goal, real[part].ravel())
                each[part] = (found + self.within[goal]).reshape(-1, BLOCK)
                for table, slope, (mean, square) in zip(tables, slopes, self.moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    table -= rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6)
        return each[real]

    def slopes(self, blocks, first, target, real):
        """Slope of each trained table, and the log probability of each target's class."""
        classes, (query, key, value, weight, total, gathered) = self.forward(blocks, first)
        weight = weight / total
        share = (real / max(1, real.sum())).astype(np.float32)
        own = np.arange(len(target)), self.classes.group[target]
        found = classes[own]
        error = np.exp(classes, out=classes)
        sums = error @ np.ones(self.classes.groups, np.float32)
        error *= (share / sums)[:, None]
        error[own] -= share
        back = (error @ self.out.T).reshape(gathered.shape)
        of_weight = back @ value.transpose(0, 2, 1)
        of_odds = weight * (of_weight - (weight * of_weight).sum(2, keepdims=True))
        near = np.bincount(np.abs(DISTANCE).ravel(), of_odds.sum(0).ravel() * (DISTANCE >= 0).ravel(), CONTEXT)
        return (self._at(blocks[:, BLOCK:], of_odds @ key), self._at(blocks, of_odds.transpose(0, 2, 1) @ query),
                self._at(blocks, weight.transpose(0, 2, 1) @ back), gathered.reshape(-1, WIDTH).T @ error,
                near.astype(np.float32)), found - np.log(sums)

    def _at(self, rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        flat = slope.reshape(-1, WIDTH)
        return np.stack([np.bincount(rows.ravel(), flat[:, i], self.classes.rows) for i in range(WIDTH)], 1).astype(np.float32)

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the probability of each subword but the texts' first, all texts in a row."""
        blocks, first, target, real = cut_blocks(texts, self.classes)
        each = np.empty(target.shape)
        for at in range(0, len(blocks), BATCH):
            part = slice(at, at + BATCH)
            classes, _ = self.forward(blocks[part], first[part])
            goal = target[part].ravel()
            own = classes[np.arange(len(goal)), self.classes.group[goal]]
            np.exp(classes, out=classes)
            each[part] = (own - np.log(classes @ np.ones(self.classes.groups, np.float32)) + self.within[goal]).reshape(-1, BLOCK)
        return each[real]

    def log_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each text's probability; a text begins and ends with the end mark."""
        owner = np.repeat(np.arange(len(texts)), [len(t) - 1 for t in texts])
        return np.bincount(owner, self.log_probabilities(texts), len(texts)) / np.log(10)


def cut_blocks(texts: list[np.ndarray], classes: Classes):
    """Every text in blocks of its own, each of which also sees the block before.

    Returns the rows seen by each block, whether it is a text's first (and
    sees only itself), the next subwords to predict, and which places have
    one: padding and a text's last subword have none.
    """
    size = np.array([len(t) for t in texts], np.int64)
    filled = -(-size // BLOCK) * BLOCK
    begin = np.cumsum(filled) - filled
    place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    stream = np.concatenate([*texts, [0]]).astype(np.int64)
    total = filled.sum()
    rows = np.zeros(total + BLOCK, np.int32)
    rows[BLOCK + place] = classes.row[stream[:-1]]
    target, real, first = np.zeros(total, np.int64), np.zeros(total, bool), np.zeros(total // BLOCK, bool)
    target[place], real[place], first[begin[size > 0] // BLOCK] = stream[1:], True, True
    real[(begin + size - 1)[size > 0]] = False
    seen = np.lib.stride_tricks.sliding_window_view(rows, CONTEXT)[::BLOCK] if total else np.zeros((0, CONTEXT), int)
    return seen, first, target.reshape(-1, BLOCK), real.reshape(-1, BLOCK)

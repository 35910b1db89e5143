"""Runs of repeated word sequences in texts: found, listed and collapsed.

A run is a stretch of words that repeats itself with some period at least
twice in a row. A suffix automaton of the words knows every sequence that
occurs; a walk from each word's state to the root visits the sequences that end
there, and tells how far back each ended last. A distance that is no longer
than the sequence is a square, the core of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from wattline.llm.batches import annotate

#: Words in the shortest run.
LEAST_WORDS = 12
#: A run of n words holds two equal sequences of n / 2 words, so of at least this many.
GRAM = LEAST_WORDS // 2
#: Distinct words that a task numbers before it starts anew.
HELD_WORDS = 500_000
_ODD = 0x9E3779B97F4A7C15


class WordNumbers(dict):
    """A number for each word met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a sequence: each state's link and length, and the states of its prefixes."""
    after, link, length, ends, last = [{}], [-1], [0], [], 0
    for n, word in enumerate(words, 1):
        state, new = last, len(after)
        after.append({})
        length.append(n)
        while state >= 0 and word not in after[state]:
            after[state][word] = new
            state = link[state]
        if state < 0:
            link.append(0)
        else:
            old, size = after[state][word], length[state] + 1
            if length[old] == size:
                link.append(old)
            else:
                copy = new + 1
                after.append(after[old].copy())
                length.append(size)
                link += copy, link[old]
                link[old] = copy
                while state >= 0 and after[state].get(word) == old:
                    after[state][word] = copy
                    state = link[state]
        ends.append(new)
        last = new
    return link, length, ends


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """For each state the top of its path; every path goes on to the child with the most states below it."""
    below, heavy, top = [1] * len(link), [0] * len(link), [0] * len(link)
    order = np.argsort(length, kind="stable").tolist()
    for state in reversed(order[1:]):
        up = link[state]
        below[up] += below[state]
        if not heavy[up] or below[state] > below[heavy[up]]:
            heavy[up] = state
    for state in order[1:]:
        up = link[state]
        top[state] = top[up] if up and heavy[up] == state else state
    return top


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(i, d): the 2 * d words up to word i are one sequence twice, and no shorter one repeated.

    The links form a tree. Each new word visits the path from its prefix's
    state to the root and colours it with its own place, as in a link-cut
    tree's access. A path is held as segments of one colour, the nearest to
    the root on top, so a visit only touches segments whose colour it ends.
    """
    link, length, ends = suffix_links(words)
    top = heavy_paths(link, length)
    segments = {}
    for i, state in enumerate(ends):
        while state > 0:
            head, size = top[state], length[state]
            up = link[head]
            shorter = length[up]
            path = segments.get(head)
            if path is None:
                segments[head] = [(size, i)]
            else:
                while path:
                    longest, place = path[-1]
                    if longest > size:
                        if shorter < i - place <= size:
                            yield i, i - place
                        break
                    if shorter < i - place <= longest:
                        yield i, i - place
                    shorter = longest
                    path.pop()
                path.append((size, i))
            state = up


def runs_of(words: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least` words, in order."""
    found, known = [], {}
    for i, period in squares(words):
        if known.get(period, 0) <= i:
            start, end = i + 1 - 2 * period, i + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            known[period] = end
            if end - start >= least:
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches whose every word is in a sequence of GRAM
    words that occurs again in the stretch, near enough for a run. All runs lie
    in them, whole."""
    count = len(words) - GRAM + 1
    if count < 2:
        return []
    grams = np.zeros(count, np.uint64)
    for i in range(GRAM):
        grams = (grams ^ words[i:i + count]) * np.uint64(_ODD)
        grams ^= grams >> np.uint64(29)
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    before, after = order[same], order[same + 1]
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(count, bool)
    again[before] = again[after] = True
    at = np.flatnonzero(again)
    edges[at] += 1
    edges[at + GRAM] -= 1
    covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    starts, ends = (np.flatnonzero(x) for x in (covered[1:] & ~covered[:-1], covered[:-1] & ~covered[1:]))
    stretch = np.searchsorted(starts, before, "right") - 1
    near = 2 * (after - before) <= ends[stretch] - starts[stretch]
    return [(int(starts[i]), int(ends[i])) for i in np.unique(stretch[near])]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text's word numbers, by start, then period."""
    return [(start + first, length, period) for first, end in repeated_stretches(words)
            for start, length, period in runs_of(words[first:end].tolist())]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, each run cut to its first period, joined by one space."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def mark_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `runs`, an array of (start, length, period) in words, and `collapsed`,
    the text with every run cut to its first period.

    A run has at least 12 words and at least two periods, and is as long as it
    can be. Words lie between ASCII white space; in `collapsed` one space
    joins them. A null or empty text has no runs and collapses to ''. Texts
    are read whole; repeated rows are kept, and columns of the new names are
    replaced. Nothing is shuffled.
    """
    numbers = WordNumbers()

    def work(texts, _):
        found = []
        for one in texts:
            if len(numbers) > HELD_WORDS:
                numbers.clear()
            words = (one or b"").split()
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words)))
            found.append(([dict(zip(("start", "length", "period"), r)) for r in runs],
                          collapsed(words, runs).decode("utf-8", "replace")))
        return [*zip(*found)]

    return annotate(docs, text, "runs array<struct<start: long, length: long, period: long>>, collapsed string", work, keep)

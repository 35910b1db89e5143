"""Byte-level byte-pair encoding of texts, and back.

Instead of merging pairs one by one, the encoder takes the longest token at
each place and steps back where two neighbours could not have come out of the
merges side by side. Whether they can is found once for each pair of tokens, so
the time grows with the length of the text only.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache, lru_cache
from struct import pack

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from wattline.llm.batches import annotate

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Texts are cut into these pieces first; no token crosses their ends.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches of whole pieces that are quick to find: a word with the space before it, or white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCHES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Stretches whose tokens a task remembers, each at most so many characters long.
HELD_STRETCHES, HELD_LENGTH = 500_000, 64


class BytePairs(dict):
    """Encodes stretches of text; a dict from each to its ids, four little-endian bytes each."""

    def __init__(self, path: str):
        self.pieces = regex.compile(SPLIT).findall
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.length = {rank: len(token) for rank, token in self.tokens.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.fits = lru_cache(1 << 20)(self._fits)
        self.shorter: dict[int, int | None] = {}
        self.find = ahocorasick.Automaton()
        for rank in sorted(self.tokens):
            self._learn(rank)
        self.find.make_automaton()

    def _learn(self, rank: int) -> None:
        """Add a token: what two tokens its last merge joins, and the longest token that it begins with.

        A token that its own merges do not produce never comes out of them and is left out.
        """
        token = self.tokens[rank]
        if len(token) > 1:
            for at in range(len(token) - 1, 0, -1):
                left, right = self.ranks.get(token[:at], rank), self.ranks.get(token[at:], rank)
                if max(left, right) < rank and self._known(left) and self._known(right) and self._fits(left, right, rank):
                    self.halves[rank] = left, right
                    break
            else:
                return
        self.find.add_word(token.decode("latin-1"), (rank, len(token) - 1))

    def _known(self, rank: int) -> bool:
        return len(self.tokens[rank]) == 1 or rank in self.halves

    def _fits(self, left: int, right: int, before: int = 1 << 62) -> bool:
        """Whether merging leaves these two tokens side by side, at least until the merge of rank `before`.

        Merges are undone from the latest back. At each step the two parts
        next to the border must not have had an earlier merge with each other;
        of equal merges the left one comes first.
        """
        limit = before
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], limit) < limit:
                return False
            if left > right and left in self.halves:
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                limit, right = right + 1, self.halves[right][0]
            elif left in self.halves:
                limit, left = left, self.halves[left][1]
            else:
                return True

    def prefix(self, rank: int) -> int | None:
        """The longest token that this one begins with, other than itself."""
        if rank not in self.shorter:
            token = self.tokens[rank]
            found = (self.ranks.get(token[:at]) for at in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((r for r in found if r is not None and self._known(r)), None)
        return self.shorter[rank]

    def encode(self, piece: bytes) -> list[int]:
        """The ids that merging the piece's bytes gives."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest, ids, at, dead, length, fits = {}, [], 0, set(), self.length, self.fits
        for end, (token, before) in self.find.iter(piece.decode("latin-1")):
            longest[end - before] = token  # of those that begin there, the last to end
        token = longest[0]
        while True:
            while token is not None and (at + length[token] in dead or ids and not fits(ids[-1], token)):
                token = self.prefix(token)
            if token is None:
                # No token leads on from here.
                dead.add(at)
                token = ids.pop()
                at -= length[token]
            else:
                ids.append(token)
                at += length[token]
                token = longest.get(at)
                if token is None:
                    return ids

    def __missing__(self, stretch: str) -> bytes:
        one = stretch.removeprefix(" ").isalpha()
        found = [i for piece in ([stretch] if one else self.pieces(stretch)) for i in self.encode(piece.encode())]
        ids = pack(f"<{len(found)}I", *found)
        if len(stretch) <= HELD_LENGTH:
            if len(self) >= HELD_STRETCHES:
                self.clear()
            self[stretch] = ids
        return ids


@cache
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def ranks_file(tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)


def encode_texts(docs: DataFrame, text: str = "text", tokenizers: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add `ids`, the text's token ids as little-endian unsigned 32-bit numbers,
    the form of files of tokens, and their number `n_tokens`.

    Special tokens are not looked for: their names are ordinary text. A null
    text is empty and has no ids. Texts are read whole, rows come back one for
    one, and columns of the new names are replaced. `tokenizers` is the folder
    with the ranks, by default the one that TOKENIZER_DIR names.
    """
    path = ranks_file(tokenizers)

    def work(texts, _):
        of_stretch = byte_pairs(path).__getitem__
        ids = [b"".join(map(of_stretch, STRETCHES.findall((t or b"").decode("utf-8", "replace")))) for t in texts]
        return ids, [len(i) // 4 for i in ids]

    return annotate(docs, text, "ids binary, n_tokens long", work, keep)


def decode_ids(rows: DataFrame, ids: str = "ids", tokenizers: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add `decoded`, the bytes that the token ids stand for; null ids are none.

    Ids that the ranks do not hold raise KeyError.
    """
    path = ranks_file(tokenizers)

    def work(many, _):
        token = byte_pairs(path).tokens.__getitem__
        return [[b"".join(map(token, np.frombuffer(one or b"", "<u4").tolist())) for one in many]]

    return annotate(rows, ids, "decoded binary", work, keep)

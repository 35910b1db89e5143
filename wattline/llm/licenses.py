"""Find license texts and notices in documents, with their extent."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from wattline.llm.batches import annotate

#: Words in a fingerprint, and fingerprints of which the least is kept.
GRAM, WINDOW = 3, 2
#: Shifts between text and template that the alignment allows for, in words.
BAND = 12
#: Share of a template's words that must be aligned.
COVERAGE = 0.8
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")

#: License notices and short licenses as their publishers word them.
TEMPLATES = {
    "Apache-2.0 reference": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "MIT reference": "Released under the MIT License",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "GPL-3.0 reference": "licensed under the GNU General Public License, version 3",
    "GPL notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
    "MPL-2.0 notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0 reference": "licensed under CC BY 4.0",
    "CC-BY-SA-4.0 reference": "licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0 reference": "licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}


def winnowed(words: np.ndarray) -> dict[int, list[int]]:
    """Fingerprints of word numbers (0: in no template), with their places.

    The least hash of every WINDOW neighbouring grams is kept, so two texts
    that share GRAM + WINDOW - 1 words in a row share a fingerprint.
    """
    n = len(words) - GRAM + 1
    if n < 1:
        return {}
    parts = np.stack([words[i:i + n] for i in range(GRAM)])
    mixed = np.zeros(n, np.uint64)
    for part in parts:
        mixed = (mixed + part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed[(parts == 0).any(0)] = np.iinfo(np.uint64).max
    least = mixed if n < WINDOW else np.minimum.reduce([np.roll(mixed, -i)[:n - WINDOW + 1] for i in range(WINDOW)])
    places: dict[int, list[int]] = {}
    known = np.flatnonzero(mixed != np.iinfo(np.uint64).max)
    for at in known[np.isin(mixed[known], least)].tolist():
        places.setdefault(int(mixed[at]), []).append(at)
    return places


class Templates:
    """The templates' words as numbers, and an inverted index of their fingerprints."""

    def __init__(self, texts: dict[str, str]):
        self.number: dict[str, int] = {}
        self.words = {name: np.array([self.number.setdefault(w, len(self.number) + 1) for w in _WORD.findall(text.lower())])
                      for name, text in texts.items()}
        self.index: dict[int, list[tuple[str, int]]] = {}
        for name, words in self.words.items():
            for mark, places in winnowed(words).items():
                self.index.setdefault(mark, []).extend((name, at) for at in places)

    def find(self, text: bytes | None) -> list[dict]:
        """The matches of all templates in a text, the longest first where they overlap."""
        body = (text or b"").decode("utf-8", "replace")
        own = np.array([self.number.get(w, 0) for w in map(str.lower, _WORD.findall(body))], int)
        starts = {(name, (place - offset) // BAND) for mark, places in winnowed(own).items()
                  for name, offset in self.index.get(mark, ()) for place in places}
        found = []
        for name, slot in starts:
            for shift in (slot * BAND, (slot + 1) * BAND):
                first, last, same = align(self.words[name], own, shift)
                if same >= COVERAGE * len(self.words[name]):
                    found.append((-same, first, last, name))
        # Few texts have a match, so only those pay for the places of their words.
        at = [m.span() for m in _WORD.finditer(body)] if found else []
        taken: list[dict] = []
        for same, first, last, name in sorted(found):
            start, end = at[first][0], at[last][1]
            if all(end <= t["start"] or start >= t["end"] for t in taken):
                taken.append({"license": name, "coverage": -same / len(self.words[name]), "start": start, "end": end})
        return sorted(taken, key=lambda t: t["start"])


def align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """First and last aligned word of the text and how many words agree, in the
    best alignment that stays within BAND words of the shift."""
    width = 2 * BAND + 1
    nothing = (0, 0, 0)  # agreeing words, minus the first, last
    row = [nothing] * (width + 1)
    for i, word in enumerate(template):
        new = [nothing] * (width + 1)
        for k in range(width):
            j = i + shift + k - BAND
            best = max(row[k + 1], new[k - 1] if k else nothing)  # skip a word of the template, or of the text
            if 0 <= j < len(text) and text[j] == word:
                same, first, _ = row[k]
                best = max(best, (same + 1, first if same else -j, j))
            new[k] = best
        row = new
    same, first, last = max(row)
    return -first, last, same


def find_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Add `licenses`: the templates found in each text, by place, with the
    share of the template's words that align and where in the text they stand
    (code points, end exclusive). Of overlapping matches the longest counts.

    A null or empty text has none. Texts are read whole, repeated rows alike;
    a column named licenses is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(templates or TEMPLATES))
    return annotate(docs, text, "licenses array<struct<license: string, coverage: double, start: int, end: int>>",
                    lambda texts, _: [[shared.value.find(t) for t in texts]], keep)

"""Licence scanner: patience alignment of texts with licence texts, file headers and notices.

Words that occur once in a passage and once in a notice are sure anchors.
The longest run of anchors in the same order is kept, and the gaps between
them are aligned the same way.  The share of a notice's words that find a
partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from forumlake.llm.text import map_texts

# The headers end before the address, which says nothing about the version.
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {0} as published by the Free Software Foundation{1}. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR
A PARTICULAR PURPOSE. See the GNU {2} for more details. You should have received a copy of the GNU {2} along
with this program."""


def gnu_headers(name: str, version: str) -> list[str]:
    """File headers for this version or any later one, and for this version only."""
    later = f"; either version {version} of the License, or (at your option) any later version"
    return [GNU_HEADER.format(name, later, name), GNU_HEADER.format(f"{name} version {version}", "", name)]


# Standard notices and file headers by which a file or page names its licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", *gnu_headers("General Public License", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", *gnu_headers("General Public License", "2")],
    "LGPL-3.0": gnu_headers("Lesser General Public License", "3"),
    "LGPL-2.1": gnu_headers("Lesser General Public License", "2.1"),
    "AGPL-3.0": gnu_headers("Affero General Public License", "3"),
    "MIT": ["Released under the MIT License."],
    "BSD": ["Released under the BSD License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "All-Rights-Reserved": ["All rights reserved."],
}
COVERAGE = 0.9
WORD = re.compile(r"[^\W_]+")


class Notice(NamedTuple):
    name: str
    words: list[str]
    counts: Counter[str]  # of the words, the longest first
    keys: dict[str, list[int]]  # places of the words of which any covered passage holds one


def standard_notices() -> dict[str, list[str]]:
    """The notices and file headers, and the full texts in ``license_texts``, by licence."""
    out = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(files("forumlake.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return out


def prepare(notices: dict[str, list[str]], coverage: float) -> list[Notice]:
    """Split the notices and pick their keys.

    A passage may lack at most ``missing`` words of a notice, so it holds at
    least one of any ``missing + 1`` of them; the longest are the rarest.
    """
    out = []
    for name, text in ((name, text) for name, texts in notices.items() for text in texts):
        words = WORD.findall(text.lower())
        missing = len(words) - ceil(coverage * len(words) - 1e-9)
        longest = sorted(range(len(words)), key=lambda i: (-len(words[i]), i))
        keys: dict[str, list[int]] = {}
        for i in longest[: missing + 1]:
            keys.setdefault(words[i], []).append(i)
        out.append(Notice(name, words, Counter(words[i] for i in longest), keys))
    return out


def may_hold(present: set[str], notice: Notice, coverage: float) -> bool:
    """Whether a text of these words may have enough of the notice's words, in any order."""
    spare = (1 - coverage) * len(notice.words) + 1e-9
    if len(present) < len(notice.counts) - spare:
        return False
    for word, count in notice.counts.items():
        if word not in present:
            spare -= count
            if spare < 0:
                return False
    return True


def longest_rising(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [v], [i]
    out = []
    at = ends[-1] if ends else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def align(a: list[str], b: list[str], a0: int = 0, b0: int = 0) -> list[tuple[int, int]]:
    """Patience alignment: (place in a, place in b) of matched words, both rising."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    pairs = [(a0 + i, b0 + i) for i in range(head)]
    ends = [(a0 + len(a) - i, b0 + len(b) - i) for i in range(tail, 0, -1)]
    a, b, a0, b0 = a[head : len(a) - tail], b[head : len(b) - tail], a0 + head, b0 + head
    in_a, in_b = Counter(a), Counter(b)
    place = {w: i for i, w in enumerate(b) if in_b[w] == 1}
    anchors = [(i, place[w]) for i, w in enumerate(a) if in_a[w] == 1 and w in place]
    anchors = [anchors[i] for i in longest_rising([j for _, j in anchors])]
    i0, j0 = 0, 0
    for i, j in [*anchors, (len(a), len(b))] if anchors else []:
        pairs += align(a[i0:i], b[j0:j], a0 + i0, b0 + j0)
        if i < len(a):
            pairs.append((a0 + i, b0 + j))
        i0, j0 = i + 1, j + 1
    return pairs + ends


def tighten(words: list[str], pairs: list[tuple[int, int]]) -> tuple[int, int]:
    """First and last place of the pairs' words in ``words``, each taken as near to the middle pair as it occurs.

    A window reaches beyond the passage, and a word there may have been matched in place of one in the passage.
    """
    middle = len(pairs) // 2
    first = last = pairs[middle][0]
    for i, _ in pairs[middle + 1 :]:
        last = words.index(words[i], last + 1)
    for i, _ in reversed(pairs[:middle]):
        first = next(k for k in range(first - 1, i - 1, -1) if words[k] == words[i])
    return first, last


def find_notices(text: str, notices: list[Notice], coverage: float) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, start, end) of each notice in the text; of overlapping ones that with the most words found."""
    present = set(WORD.findall(text.lower()))
    wanted = [n for n in notices if may_hold(present, n, coverage)]
    if not wanted:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    found = []
    for notice in wanted:
        size = len(notice.words)
        needed = coverage * size - 1e-9
        slack = size // 4 + 1
        # Keys that put the notice at nearly the same place share a window.
        step = max(size // 8, 1)
        for near in sorted({(at - place) // step for at, word in enumerate(words) for place in notice.keys.get(word, ())}):
            first = max(near * step - slack, 0)
            window = words[first : (near + 1) * step - 1 + size + slack]
            if (Counter(window) & notice.counts).total() < needed:
                continue
            pairs = align(window, notice.words, first)
            if len(pairs) >= needed:
                start, end = tighten(words, pairs)
                found.append((-len(pairs), -len(pairs) / size, spans[start][0], spans[end][1], notice.name))
    kept: list[tuple[int, int, str, float]] = []  # in the order of the text
    for _, share, start, end, name in sorted(found):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, name, -share))
    return [(name, share, start, end) for start, end, name, share in kept]


def scan_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``coverage``, ``start`` and ``end``.

    Positions count code points of the text.  Documents without a notice,
    and null or empty texts, give no row; repeated documents repeat theirs.
    """
    prepared = prepare(notices or standard_notices(), coverage)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        rows = [(d, *hit) for d, t in zip(frame["doc_id"], frame["text"]) for hit in find_notices(t, prepared, coverage)]
        return pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    return map_texts(documents.select("doc_id", "text"), run, "doc_id long, license string, coverage double, start int, end int", "doc_id")

"""Licences in texts, found by conditional compression and word differences.

Two kinds of blocks are looked at, each over as many lines as it takes. One is a
licence's own text, told by runs of words that it shares with a template; the
other is a notice that names a licence. Every licence has a template, its text
and notices, which serves as a raw Zstandard dictionary: the more it shrinks a
block, the likelier the block is that licence's. The likeliest are tried first.
A licence text is confirmed by its word differences from the template, a notice
by all words of a name in a row. Copies with other holders' names still count,
texts of sibling licences don't.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import buffers, hash_spans, window_hashes, word_bounds

# Names by which notices call each licence. Up to ``GAP`` words can stand for "…".
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT licence", "License: MIT", "License-Identifier: MIT", "licensed under MIT",
            "licensed under the MIT", "OR MIT", "AND MIT"],
    "ISC": ["ISC License", "ISC licence", "License: ISC", "License-Identifier: ISC", "licensed under ISC", "OR ISC", "AND ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2", "GPL-2.0",
                "GNU General Public License as published by … version 2", "version 2 of the GNU General Public License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3", "GPL-3.0",
                "GNU General Public License as published by … version 3", "version 3 of the GNU General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1",
                 "GNU Lesser General Public License as published by … version 2.1", "version 2.1 of the GNU Lesser General Public License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0",
                 "GNU Lesser General Public License as published by … version 3", "version 3 of the GNU Lesser General Public License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0",
                 "GNU Affero General Public License as published by … version 3", "version 3 of the GNU Affero General Public License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
}

# How notices introduce the name.
FRAMES = ["Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under {}.",
          "This work is licensed under the {}.", "This file is distributed under the terms of the {}."]

#: Compression level; lower ones miss matches in short blocks.
LEVEL = 10
#: Words in a row that tell a licence text, and first words of a name that tell a notice.
RUN, LEAD = 6, 4
#: Words that may lie between two such runs, and inside a name with a gap.
BREAK, GAP = 60, 14
#: A licence text counts from this share of the template's words, or this many.
SHARE, ENOUGH = 0.6, 150
#: Words that may differ in a licence text: some for its holder, and a share of its length.
HOLDER, DIFFERENT = 12, 0.05

FOUND = "array<struct<license: string, start: int, block: string, gain: double, differences: array<string>>>"

_WORD = re.compile(r"\w+")
_NOTICE_WORDS = set(_WORD.findall(" ".join(FRAMES).lower())) | {"license", "licence"}
# What must stand in or near a name, so that "Apache 2.0" as a server's version is no notice.
_MARKER = re.compile(r"licen[sc]|spdx|(?:released|distributed) under|creative commons|\bcc\b|\bcc0|gpl")
_FOLD = np.array([b if chr(b).isalnum() or b == 95 else 32 for b in range(128)] + [32] * 128, np.uint8)
_FOLD[65:91] += 32


class Template(NamedTuple):
    license: str
    words: list[str]
    names: list[list[str]]
    dictionary: bytes


def license_texts() -> dict[str, str]:
    """The texts that come with this package, which executors may lack."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("matchlake.llm").joinpath("licenses").iterdir()
            if f.name.endswith(".txt")}


def _templates(texts: dict[str, str]) -> list[Template]:
    """The licences; those without a text are known by their notices only."""
    out = []
    for key, names in NAMES.items():
        text = texts.get(key, "")
        notices = "\n".join(f.format(n) for n in names for f in FRAMES)
        out.append(Template(key, _WORD.findall(text.lower()),
                            sorted((re.findall(r"\w+|…", n.lower()) for n in names), key=len, reverse=True), f"{text}\n{notices}".encode()))
    return out


def _lower(words: list[str]) -> list[str]:
    """``words`` in lower case; a German "mit" gets a blank, so that it isn't taken for the licence."""
    return ["mit " if w == "mit" and not after.lower().startswith("licen") else w.lower() for w, after in zip(words, [*words[1:], ""])]


def _end(words: list[str], at: int, name: list[str]) -> int:
    """Where ``name`` ends if it stands in ``words`` at ``at``, else -1."""
    if "…" not in name:
        return at + len(name) if words[at:at + len(name)] == name else -1
    cut = name.index("…")
    lead, rest = name[:cut], name[cut + 1:]
    if words[at:at + cut] != lead:
        return -1
    # The first version named is the one meant.
    for i in range(at + cut, min(at + cut + GAP + 1, len(words))):
        if words[i] == rest[0]:
            return i + len(rest) if words[i:i + len(rest)] == rest else -1
    return -1


def word_differences(template: list[str], block: list[str]) -> tuple[int, list[str]]:
    """How many words of ``template`` the block lacks, and the words it has beyond them.

    Follows a longest common subsequence, whose table is kept as one bit a cell.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(template):
        places[word] |= 1 << i
    full = (1 << len(template)) - 1
    row, rows = full, []
    for word in block:
        both = row & places.get(word, 0)
        row = (row + both | row - both) & full
        rows.append(row)
    i, j, lacking, more = len(template), len(block), 0, []
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i, lacking = i - 1, lacking + 1
        elif j > 1 and not rows[j - 2] >> i - 1 & 1:
            j -= 1
            more.append(block[j])
        else:
            i, j = i - 1, j - 1
    return lacking + i, block[:j] + more[::-1]


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all ASCII words without their punctuation, and each text's first word."""
    for data, bounds in buffers(texts):
        data = _FOLD[data]
        starts, ends, first = word_bounds(data, bounds)
        yield hash_spans(data, starts, ends), first


class Scanner:
    def __init__(self, texts: dict[str, str]):
        self.templates = _templates(texts)
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        kind = zstandard.DICT_TYPE_RAWCONTENT
        self.with_template = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(t.dictionary, dict_type=kind))
                              for t in self.templates]
        self.known: dict[str, list[tuple[str, float, list[str]]]] = {}
        #: Where each run stands in the licence texts that hold it once.
        self.runs: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        self.by_lead: dict[str, list[list[str]]] = defaultdict(list)
        leads = defaultdict(set)
        for k, t in enumerate(self.templates):
            at = defaultdict(list)
            for i, run in enumerate(_runs(t.words)):
                at[run].append(i)
            for run, places in at.items():
                leads[RUN].add(" ".join(run))
                if len(places) == 1:
                    self.runs[run].append((k, places[0]))
            for name in t.names:
                self.by_lead[name[0]].append(name)
                lead = name[:min(LEAD, len(name))]
                leads[len(lead)].add(" ".join(lead))
        self.leads = {}
        for width, phrases in leads.items():
            # Runs with letters beyond ASCII fall apart; their neighbours find the text.
            hashed = [window_hashes(h[a:b], width) for h, first in _hashed(pa.array(sorted(phrases)))
                      for a, b in zip(first, first[1:]) if b - a == width]
            self.leads[width] = np.unique(np.concatenate(hashed))

    def candidates(self, texts: pa.Array) -> np.ndarray:
        """Whether each text holds a run of a licence text or the first words of a name."""
        out = [np.empty(0, bool)]
        for hashes, first in _hashed(texts):
            hit = np.zeros(len(hashes) + 1, np.int64)
            for width, known in self.leads.items():
                windows = window_hashes(hashes, width)
                at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
                hit[1:len(windows) + 1] |= known[at] == windows
            out.append(np.diff(np.cumsum(hit)[first]) > 0)
        return np.concatenate(out)

    def scan(self, text: str) -> list[tuple[str, int, str, float, list[str]]]:
        """Licence, start, wording, gain and differences of every licence text and notice, in order."""
        spans = [m.span() for m in _WORD.finditer(text)]
        words = _lower([text[s:e] for s, e in spans])
        found, used = [], []
        for license, first, end, gain, more in self.texts(text, spans, words):
            used.append((first, end))
            found.append((license, spans[first][0], text[spans[first][0]:spans[end - 1][1]], gain, more))
        for start, end in self.notices(text, spans, words, sorted(used)):
            block = text[start:end]
            if len(self.known) > 1 << 16:
                self.known.clear()
            if block not in self.known:
                self.known[block] = self.judge(block)
            found += [(name, start, block, gain, more) for name, gain, more in self.known[block]]
        return sorted(found, key=lambda x: x[1])

    def gain(self, k: int, data: bytes, alone: int) -> float:
        return 1 - len(self.with_template[k].compress(data)) / alone

    def texts(self, text: str, spans: list[tuple[int, int]], words: list[str]) -> list[tuple[str, int, int, float, list[str]]]:
        """Licence texts by their first and last words: ranked by compression, confirmed by differences."""
        chains: dict[int, list[list[int]]] = defaultdict(list)
        for i, run in enumerate(_runs(words)):
            for k, at in self.runs.get(run, ()):
                last = chains[k][-1] if chains[k] else None
                if last and last[3] - RUN < at <= last[3] + BREAK and i <= last[1] + BREAK:
                    last[1], last[3] = i + RUN, at + RUN
                else:
                    chains[k].append([i, i + RUN, at, at + RUN])
        ranked = []
        for k, found in chains.items():
            for first, end, at, to in found:
                if to - at >= min(SHARE * len(self.templates[k].words), ENOUGH):
                    data = text[spans[first][0]:spans[end - 1][1]].encode()
                    alone = len(self.plain.compress(data))
                    gain = self.gain(k, data, alone)
                    ranked.append((-gain * alone, k, first, end, at, to, gain))
        confirmed = []
        for _, k, first, end, at, to, gain in sorted(ranked):
            allowed = HOLDER + DIFFERENT * (to - at)
            if abs(end - first - to + at) > allowed or any(first < e and s < end for _, s, e, _, _ in confirmed):
                continue
            lacking, more = word_differences(self.templates[k].words[at:to], words[first:end])
            if max(lacking, len(more)) <= allowed:
                confirmed.append((self.templates[k].license, first, end, gain, more))
        return confirmed

    def notices(self, text: str, spans: list[tuple[int, int]], words: list[str], used: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Starts and ends of the lines that hold a name and what marks it as a licence's, outside ``used``."""
        out: list[tuple[int, int]] = []
        for i, word in enumerate(words):
            if word not in self.by_lead:
                continue
            end = max(_end(words, i, name) for name in self.by_lead[word])
            if end < 0 or any(s <= i < e for s, e in used):
                continue
            near = " ".join(words[i:end])
            first, last = i, end
            if not _MARKER.search(near):
                before = next((j for j in range(i - 1, max(i - 12, -1), -1) if _MARKER.search(" ".join(words[j:i]))), None)
                after = next((j for j in range(end + 1, min(end + 5, len(words) + 1)) if _MARKER.search(" ".join(words[end:j]))), None)
                if before is None and after is None:
                    continue
                first, last = (before, end) if before is not None else (i, after)
            start = text.rfind("\n", 0, spans[first][0]) + 1
            stop = text.find("\n", spans[last - 1][1])
            stop = stop if stop >= 0 else len(text)
            if out and start < out[-1][1]:
                out[-1] = (min(start, out[-1][0]), max(stop, out[-1][1]))
            else:
                out.append((start, stop))
        return out

    def judge(self, block: str) -> list[tuple[str, float, list[str]]]:
        """The licences that a notice names: ranked by compression, confirmed by wording."""
        data = block.encode()
        alone = len(self.plain.compress(data))
        gains = [self.gain(k, data, alone) for k in range(len(self.templates))]
        words = _lower(_WORD.findall(block))
        confirmed, used = [], set()
        for k in sorted(range(len(gains)), key=lambda k: -gains[k]):
            places = ((i, _end(words, i, name)) for name in self.templates[k].names for i in range(len(words)))
            span = next((s for i, end in places if end >= 0 and not (s := set(range(i, end))) & used), None)
            if span:
                used |= span
                confirmed.append((self.templates[k].license, gains[k], span))
        return [(license, gain, [w.strip() for j, w in enumerate(words) if j not in span and w not in _NOTICE_WORDS])
                for license, gain, span in confirmed]


def _runs(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(RUN)))


def _scan() -> Callable:
    scanners: list[Scanner] = []
    licenses = license_texts()

    def run(texts: pa.Array) -> pa.Array:
        if not scanners:
            scanners.append(Scanner(licenses))
        names = ("license", "start", "block", "gain", "differences")
        rows = [[dict(zip(names, x)) for x in scanners[0].scan(texts[i].as_py())] if hit else []
                for i, hit in enumerate(scanners[0].candidates(texts))]
        return pa.array(rows, pa.list_(pa.struct([
            ("license", pa.string()), ("start", pa.int32()), ("block", pa.string()), ("gain", pa.float64()),
            ("differences", pa.list_(pa.string()))])))
    return run


def notices(text: Column) -> Column:
    """All licence texts and notices in a text; none for a null or empty one."""
    return F.arrow_udf(_scan(), FOUND)(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licenses`` (distinct, sorted) and ``notices`` of every row of ``docs``.

    Repeated rows are scanned each; an empty table gives an empty result, and
    other columns are ignored.
    """
    return docs.select("doc_id", notices(F.col("text")).alias("notices")) \
        .select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")

"""Periodic runs: stretches of words that repeat with one period, such as "buy now buy now buy now buy now".

A run is a stretch of at least ``LEAST_REPEATS`` periods and ``LEAST_WORDS``
words whose words ``period`` apart are identical, which no neighbouring word
extends, under its smallest period.

The words are recompressed: rounds that name each block of one repeated symbol
alternate with rounds that name pairs of neighbours, until one symbol is left.
Equal stretches get equal names except at their ends, so this grammar tells
how far two places agree in a number of steps that grows with the logarithm of
the text. Each period is tried on a grid of places so wide that any run holds
one; where a word recurs after the period, the grammar gives the exact ends of
the run. All grids together are as large as the harmonic sum of the periods.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import mix

LEAST_REPEATS, LEAST_WORDS = 4, 6

#: Bytes of text searched together; a longer text is searched by itself.
TOGETHER = 1 << 20

#: Grid places tried in one go.
PLACES = 1 << 20

RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text binary"
_run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level(NamedTuple):
    """A text in the symbols of one round, and how the next round joins them."""

    symbols: np.ndarray
    #: The next symbol that each symbol becomes part of.
    parents: np.ndarray
    #: Where each next symbol starts, and the end.
    firsts: np.ndarray
    #: Whether the next symbols are blocks of one symbol, not pairs.
    blocks: bool

    def mirrored(self) -> Level:
        """The same level of the text read backwards."""
        return Level(self.symbols[::-1], (len(self.firsts) - 2 - self.parents)[::-1],
                     (len(self.symbols) - self.firsts)[::-1], self.blocks)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of a grammar for a text, whose first and last symbols occur once."""
    levels, names, turn = [], int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        turn += 1
        for blocks in (True, False):
            if blocks:
                joined = symbols[1:] == symbols[:-1]
            else:
                right = mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1) > 0
                joined = right[1:] & ~right[:-1]
            if not joined.any():
                continue
            starts = np.concatenate([[True], ~joined])
            firsts = np.append(np.flatnonzero(starts), len(symbols))
            levels.append(Level(symbols, np.cumsum(starts) - 1, firsts, blocks))
            sizes = np.diff(firsts)
            following = symbols[firsts[:-1]]
            many = np.flatnonzero(sizes > 1)
            told = sizes[many] if blocks else symbols[firsts[many] + 1]
            distinct, named = np.unique(following[many] * max(names, len(symbols) + 1) + told, return_inverse=True)
            following[many] = names + named
            symbols, names = following, names + len(distinct)
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, for many places at once.

    Each question climbs while both places begin symbols of the next level,
    passing what is left of their present ones, and descends from the first
    symbols that differ.
    """
    from_a, which = a, np.arange(len(a))
    parted = []
    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        at_once = (which[~same], a[~same], b[~same])
        which, a, b = which[same], a[same], b[same]
        over_a, over_b = level.parents[a], level.parents[b]
        begin = (level.firsts[over_a] == a) & (level.firsts[over_b] == b)
        shared = np.where(begin, 0, np.minimum(level.firsts[over_a + 1] - a, level.firsts[over_b + 1] - b))
        a, b = a + shared, b + shared
        over_a, over_b = level.parents[a], level.parents[b]
        begin = (level.firsts[over_a] == a) & (level.firsts[over_b] == b)
        parted.append([np.concatenate(x) for x in zip(at_once, (which[~begin], a[~begin], b[~begin]))])
        which, a, b = which[begin], over_a[begin], over_b[begin]
        if not len(which):
            break
    for level, later in zip(levels[len(parted) - 1::-1], reversed(parted)):
        a, b = level.firsts[a], level.firsts[b]
        if level.blocks:
            shared = np.minimum(level.firsts[level.parents[a] + 1] - a, level.firsts[level.parents[b] + 1] - b)
        else:
            shared = 1
        shared = (level.symbols[a] == level.symbols[b]) * shared
        which, a, b = (np.concatenate(x) for x in zip((which, a + shared, b + shared), later))
    result = np.empty(len(from_a), np.int64)
    result[which] = a
    return result - from_a


def grid(firsts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try, for texts that start at ``firsts`` and have ``counts`` words."""
    longest = np.where(counts >= LEAST_WORDS, np.maximum(counts // LEAST_REPEATS, 1), 0)
    text = np.repeat(np.arange(len(counts)), longest)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(longest) - longest, longest)
    step = np.maximum(LEAST_REPEATS * period, LEAST_WORDS) - period
    places = -(-(counts[text] - period) // step)
    ends = np.cumsum(places)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] - places[at] + PLACES, "right")))
        n = places[at:end]
        steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(firsts[text[at:end]], n) + steps * np.repeat(step[at:end], n), np.repeat(period[at:end], n)
        at = end


def find_runs(words: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start, then period.

    ``words`` holds numbered words; every text has a word of its own before it
    and after it, which occurs nowhere else.
    """
    levels = recompress(words)
    backwards = [level.mirrored() for level in levels]
    found = [np.empty((3, 0), np.int64)]
    for place, period in grid(firsts, counts):
        recurs = words[place] == words[place + period]
        place, period = place[recurs], period[recurs]
        start = place - agreement(backwards, len(words) - place, len(words) - place - period)
        length = place + period + agreement(levels, place, place + period) - start
        enough = length >= np.maximum(LEAST_REPEATS * period, LEAST_WORDS)
        found.append(np.unique(np.stack([start, length, period])[:, enough], axis=1))
    # A stretch found under several periods has the smallest of them; np.unique sorts by start, length and period.
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    own = np.ones(len(start), bool)
    own[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[own], length[own], period[own]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    split = [text.split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    flat = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    # Texts are set apart by numbers that no word has.
    firsts = np.cumsum(counts + 1) - counts
    words = np.full(len(flat) + len(texts) + 1, -1, np.int64)
    within = np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(len(flat))
    words[within] = flat.indices.to_numpy()
    apart = words < 0
    words[apart] = len(flat.dictionary) + np.arange(len(texts) + 1)
    start, length, period = find_runs(words, firsts, counts)

    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.cumsum(steps)[:-1] == 0
    of = np.searchsorted(firsts, start, "right") - 1
    runs = pa.StructArray.from_arrays([start - firsts[of], length, period], fields=list(_run))
    texts = [b" ".join(own if kept[first:first + len(own)].all() else [w for w, k in zip(own, kept[first:]) if k])
             for own, first in zip(split, firsts.tolist())]
    return pa.record_batch([
        pa.array(doc_ids, pa.int64()), pa.array(counts),
        pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(split) + 1)).astype(np.int32), runs),
        pa.array(texts, pa.binary())], names=["doc_id", "n_words", "runs", "kept_text"])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= TOGETHER:
                yield _search(doc_ids, texts)
                doc_ids, texts, size = [], [], 0
        if texts:
            yield _search(doc_ids, texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of ``docs`` (``doc_id``, ``text``; other columns are left out) and collapse them.

    Returns one row per input row: ``n_words``, ``runs`` (start, length and
    period in words, by start, then period) and ``kept_text``, in which each run
    is cut down to its first period; its words are joined by one space. A null
    or blank text has no words. Rows that repeat are searched on their own, and
    an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_batches, RESULT) \
        .withColumn("kept_text", F.col("kept_text").cast("string"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of every text, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period, then the
    smallest start and period; a text without runs has none.
    """
    ahead = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = F.transform("runs", lambda run: F.concat(
        run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    return collapse_runs(docs).withColumn("best", ahead).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("collapsed_sha256"))

"""Removal of passages that occur more than once in a corpus.

A window of ``width`` consecutive words is repeated when the same words also
start anywhere else, in another text or in the same one. Every word that a
repeated window covers goes, from all copies.

Fixed blocks anchor the search. Each text is cut into blocks of ``block``
words that do not overlap; these are the reference index. Rolling runs of as
many words probe it. Probes are taken in bursts of ``block`` neighbouring
positions, one burst every ``width - 2 * block + 2`` positions: any window
holds a whole burst, and one of its runs lines up with a block of the other
copy, so no repeated window is missed. Blocks that a probe elsewhere hits are
then extended: every window around them is compared with all other such
windows, which gives the exact extent of each repeat.

Runs are compared by hash: 40 bits to find candidates, 64 bits to decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.shared import by_bucket, count_parts, pack, part_of, unpack
from matchlake.llm.words import hashed_words, window_hashes

#: Marks of a key in a part: it is a block, it is a probe, it repeats within the part.
BLOCK, PROBE, REPEATED = 1, 2, 4

MESSAGE = "bucket int, part int, keys binary, marks binary"
ANSWER = "part int, keys binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_text binary, kept_sha256 string"

_message = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("marks", pa.binary())])
_answer = pa.schema([("part", pa.int32()), ("keys", pa.binary())])


def _distinct(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their marks; a block and a probe at two positions make a repeat."""
    order = np.argsort(keys, kind="stable")
    keys, marks = keys[order], marks[order]
    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    if not len(at):
        return keys, marks
    both = np.bitwise_or.reduceat(marks, at)
    many = np.diff(at, append=len(keys)) > 1
    return keys[at], both | np.where(many & (both & 3 == 3), REPEATED, 0).astype(np.uint8)


def _messages(part: int, keys: np.ndarray, marks: np.ndarray, buckets: int) -> pa.Table:
    keys, marks = _distinct(keys, marks)
    rows = [(b, part, pack(keys[s]), marks[s].tobytes()) for b, s in by_bucket(keys, buckets)]
    return pa.table(list(zip(*rows)) if rows else [[]] * 4, schema=_message)


def _answers(messages: pa.Table) -> pa.Table:
    """For each part, those of its keys that also occur elsewhere."""
    parts = messages["part"].to_pylist()
    keys = [unpack(x) for x in messages["keys"].to_pylist()]
    marks = np.concatenate([np.frombuffer(x, np.uint8) for x in messages["marks"].to_pylist()])
    found, seen = _distinct(np.concatenate(keys), marks)
    found = found[seen & REPEATED > 0]
    rows = [(p, pack(hit)) for p, own in zip(parts, keys) if len(hit := own[_within(own, found)])]
    return pa.table(list(zip(*rows)) if rows else [[]] * 2, schema=_answer)


def _within(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each key is in a sorted array."""
    if not len(among):
        return np.zeros(len(keys), bool)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


def _told(answers: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpack, answers["keys"].to_pylist())]))


def _room(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's position in its text, and whether ``width`` words start there."""
    counts = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return place, place + width <= np.repeat(counts, counts)


def _anchors(first: np.ndarray, hashes: np.ndarray, width: int, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, key and marks of every block and probe."""
    place, fits = _room(first, block)
    marks = (place % block == 0) * BLOCK + (place % (width - 2 * block + 2) < block) * PROBE
    at = np.flatnonzero(fits & (marks > 0))
    return at, window_hashes(hashes, block)[at] >> np.uint64(24) << np.uint64(24), marks[at].astype(np.uint8)


def _windows_at(first: np.ndarray, anchors: np.ndarray, width: int, block: int) -> np.ndarray:
    """Starts of the windows that hold a whole block at one of ``anchors``."""
    steps = np.zeros(first[-1] + 1, np.int64)
    np.add.at(steps, np.maximum(anchors - (width - block), 0), 1)
    np.add.at(steps, anchors + 1, -1)
    return np.flatnonzero((np.cumsum(steps)[:-1] > 0) & _room(first, width)[1])


def _probe(width: int, block: int, buckets: int) -> Callable:
    def run(key: tuple, docs: pa.Table) -> pa.Table:
        hashes, first = hashed_words(docs["text"].combine_chunks())
        return _messages(key[0].as_py(), *_anchors(first, hashes, width, block)[1:], buckets)
    return run


def _extend(width: int, block: int, buckets: int) -> Callable:
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows or not answers.num_rows:
            return _message.empty_table()
        hashes, first = hashed_words(docs["text"].combine_chunks())
        at, keys, marks = _anchors(first, hashes, width, block)
        starts = _windows_at(first, at[(marks & BLOCK > 0) & _within(keys, _told(answers))], width, block)
        keys = window_hashes(hashes, width)[starts]
        return _messages(key[0].as_py(), keys, np.full(len(keys), BLOCK | PROBE, np.uint8), buckets)
    return run


def _remove(width: int, schema: pa.Schema) -> Callable:
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts = docs["text"].combine_chunks()
        hashes, first = hashed_words(texts)
        covered = np.zeros(len(hashes), bool)
        if answers.num_rows:
            starts = np.flatnonzero(_room(first, width)[1])
            starts = starts[_within(window_hashes(hashes, width)[starts], _told(answers))]
            steps = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + width, -1)
            covered = np.cumsum(steps)[:-1] > 0
        kept = [b" ".join(words) for words in _kept_words(texts, covered, first)]
        return pa.table([
            docs["doc_id"], np.diff(first), np.diff(np.concatenate([[0], np.cumsum(covered)])[first]),
            kept, [hashlib.sha256(x).hexdigest() for x in kept]], schema=schema)
    return run


def _kept_words(texts: pa.Array, covered: np.ndarray, first: np.ndarray) -> Iterator[list[bytes]]:
    for text, start, end in zip(texts, first[:-1].tolist(), first[1:].tolist()):
        words = (text.as_py() or b"").split()
        gone = covered[start:end]
        yield [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words


def remove_repeats(docs: DataFrame, width: int = 50, block: int | None = None, parts: int | None = None) -> DataFrame:
    """Cut repeated windows out of ``docs`` (``doc_id``, ``text``; other columns are left out).

    Returns one row per input row: ``n_words``, ``n_removed``, the kept words
    joined by one space (``kept_text``) and their SHA-256. A null or blank text
    has no words; a text shorter than ``width`` loses nothing. Rows that repeat
    an id or a text are documents of their own, so both copies lose their
    repeated windows. An empty table gives an empty result.
    """
    block = block or max(1, width // 5)
    if width < 3 * block - 2:
        raise ValueError("a window must be long enough to hold a burst of probes beside a block")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    parts = parts or count_parts(texts)
    dealt = texts.select(part_of("doc_id", parts).alias("part"), "doc_id", "text")
    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.binary()), ("kept_sha256", pa.string())])

    hits = dealt.groupBy("part").applyInArrow(_probe(width, block, parts), MESSAGE) \
        .groupBy("bucket").applyInArrow(_answers, ANSWER)
    repeats = dealt.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(_extend(width, block, parts), MESSAGE) \
        .groupBy("bucket").applyInArrow(_answers, ANSWER)
    return dealt.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(_remove(width, result), RESULT) \
        .withColumn("kept_text", F.col("kept_text").cast("string"))

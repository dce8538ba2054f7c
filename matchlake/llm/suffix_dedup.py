"""Removal of strings that an earlier document already holds, byte by byte, by suffix arrays.

Texts are dealt into shards. Each shard sorts all its suffixes by Larsson and
Sadakane's refinement: suffixes that agree so far are told apart by the rank of
the suffix that starts where the agreement ends, so the sorted depth doubles.
Kasai's walk then gives how much neighbours in this order share. Strings of
``width`` bytes that are equal stand side by side, and all of them but those of
the smallest ``doc_id`` go.

Shards are merged by their strings' keys. Sorted keys go to buckets, where they
meet those of other shards, and a shard finds what it is told by binary search.
To send few keys, consecutive strings that share their smallest ``GRAM``-byte
piece form a stretch. Shards first ask which pieces occur in other shards, then
which whole stretches with such a piece do in an earlier document. Only where
none does, and the piece also occurs in other stretches, are the strings of the
stretch asked for one by one. Between shards, strings are compared by 64-bit
hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.shared import pack, part_of, unpack
from matchlake.llm.words import mix

#: Bytes of text in one shard; a longer text is a shard's whole content.
SHARD_BYTES = 4 << 20

#: Bytes of the pieces that shards compare first.
GRAM = 24

#: Ends each text; UTF-8 never holds this byte.
END = b"\xff"

#: Suffixes compared side by side in Kasai's walk, and bytes hashed in one go.
LANES, SLICE = 8192, 1 << 15

#: What a bucket tells a shard about keys: other shards hold them, an earlier document does,
#: or none does, but their piece has other stretches too.
SHARED, EARLIER, FIRST = 0, 1, 2

MESSAGE = "bucket int, shard int, keys binary, docs binary, pieces binary"
ANSWER = "shard int, told int, keys binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary, kept_sha256 string"
_message = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()),
                      ("pieces", pa.binary())])
_answer = pa.schema([("shard", pa.int32()), ("told", pa.int32()), ("keys", pa.binary())])
_result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_text", pa.binary()), ("kept_sha256", pa.string())])


# -- one shard ----------------------------------------------------------------

def sort_suffixes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where the suffixes of ``data`` start, in order.

    Also which of them may share ``width`` bytes with the one before, and how many they share at least.
    """
    n = len(data)
    bits = np.uint64(n.bit_length())
    # As many letters as fit beside the place of a suffix are sorted at once; the fewer there are, the shorter.
    letters = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    letter_bits = int(letters[-1]).bit_length()
    sorted_to = (64 - int(bits)) // letter_bits
    keys, padded = np.empty(n, np.uint64), np.append(letters[data], np.zeros(64, np.uint16))
    for at in range(0, n, SLICE):
        end = min(at + SLICE, n)
        part = padded[at:end + 64].astype(np.uint64)
        key = part[:end - at]
        for i in range(1, sorted_to):
            key = key << np.uint64(letter_bits) | part[i:end - at + i]
        keys[at:end] = key << bits | np.arange(at, end, dtype=np.uint64)
    keys.sort()
    order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int32)
    keys >>= bits
    starts = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    del keys
    # Ranks start from 1, as nothing comes before the end of the data.
    ranks = np.zeros(n + 1, np.int32)
    first = np.flatnonzero(starts)
    ranks[order] = np.repeat(first[:-1].astype(np.int32) + np.int32(1), np.diff(first))
    close, least = (~starts[:-1], sorted_to) if sorted_to <= width else (np.ones(n, bool), 0)
    unsorted = np.flatnonzero(~(starts[:-1] & starts[1:]))
    while len(unsorted):
        _refine(order, starts, ranks, unsorted, sorted_to)
        first = np.flatnonzero(starts[unsorted])
        ranks[order[unsorted]] = np.repeat(unsorted[first], np.diff(first, append=len(unsorted))) + 1
        unsorted = unsorted[~(starts[unsorted] & starts[unsorted + 1])]
        sorted_to *= 2
        if sorted_to <= width:
            close, least = ~starts[:-1], sorted_to
    return order, close, least


def _refine(order: np.ndarray, starts: np.ndarray, ranks: np.ndarray, unsorted: np.ndarray, sorted_to: int) -> None:
    """Sort each group of suffixes that agree in ``sorted_to`` bytes by the ranks of what follows."""
    rank_bits = int(len(order)).bit_length()
    together = 1 << (63 - rank_bits) // 2
    groups = np.append(np.flatnonzero(starts[unsorted]), len(unsorted))
    at = 0
    while at < len(groups) - 1:
        end = max(at + 1, int(np.searchsorted(groups, groups[at] + together, "right")) - 1)
        places = unsorted[groups[at]:groups[end]]
        suffixes = order[places]
        bits = np.uint64(len(places).bit_length())
        group = np.repeat(np.arange(end - at, dtype=np.uint64), np.diff(groups[at:end + 1]))
        keys = (group << np.uint64(rank_bits) | ranks[np.minimum(suffixes + np.int64(sorted_to), len(order))].astype(np.uint64)) << bits
        keys = np.sort(keys | np.arange(len(places), dtype=np.uint64))
        order[places] = suffixes[keys & ((np.uint64(1) << bits) - np.uint64(1))]
        keys >>= bits
        starts[places[1:]] |= keys[1:] != keys[:-1]
        at = end


def common_prefixes(data: np.ndarray, order: np.ndarray, close: np.ndarray, least: int, width: int) -> np.ndarray:
    """How many bytes, up to ``width``, the ``close`` suffixes share with the one before them in ``order``.

    They are known to share ``least``. The next suffix in the text shares at most one byte less with its own
    predecessor, so the walk through the text resumes there. Many stretches of
    the text are walked at once, eight bytes at a time.
    """
    before = np.full(len(data), -1, np.int32)
    before[order[1:]] = np.where(close[1:], order[:-1], -1)
    here = np.flatnonzero(before >= 0)
    there, follows = before[here], np.diff(here, prepend=-1) == 1
    padded = np.append(data, np.zeros(width + 8, np.uint8))
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)).copy()
    steps = -(-len(here) // LANES)
    shared = np.zeros(len(here), np.int64)
    for step in range(steps):
        lanes = np.arange(step, len(here), steps)
        known = np.maximum((shared[lanes - 1] - 1) * follows[lanes] if step else 0, np.full(len(lanes), least))
        going, a, b = np.arange(len(lanes)), here[lanes], there[lanes]
        while len(going):
            differ = eight[a + known[going]] ^ eight[b + known[going]]
            lowest = differ & (~differ + np.uint64(1))
            known[going] += np.where(differ == 0, 8, np.frexp(lowest.astype(np.float64))[1] - 1 >> 3)
            more = (differ == 0) & (known[going] < width)
            going, a, b = going[more], a[more], b[more]
        shared[lanes] = np.minimum(known, width)
    result = np.zeros(len(data), np.int32)
    result[here] = shared
    return result[order]


class Shard(NamedTuple):
    """Texts one after another, each closed by ``END``."""

    texts: list[bytes]
    data: np.ndarray
    #: Where each text starts, and the end.
    bounds: np.ndarray
    #: The ``doc_id`` that each byte belongs to; a null comes before all others.
    docs: np.ndarray
    #: Whether ``width`` bytes of one text start at each byte.
    fits: np.ndarray


def _shard(docs: pa.Table, width: int) -> Shard:
    texts = [text or b"" for text in docs["text"].to_pylist()]
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    ids = docs["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy()
    left = np.repeat(bounds[1:], sizes) - np.arange(bounds[-1])
    return Shard(texts, np.frombuffer(END.join([*texts, b""]), np.uint8), bounds, np.repeat(ids, sizes), left > width)


def _repeated_within(shard: Shard, width: int) -> np.ndarray:
    """Whether the string that starts at each byte also starts in an earlier document of the shard."""
    order, close, least = sort_suffixes(shard.data, width)
    same = common_prefixes(shard.data, order, close, least, width) >= width
    equal = np.flatnonzero(same | np.append(same[1:], False))
    order, first = order[equal], np.flatnonzero(~same[equal])
    docs = shard.docs[order]
    repeated = np.zeros(len(shard.data), bool)
    if len(equal):
        repeated[order] = np.repeat(np.minimum.reduceat(docs, first), np.diff(first, append=len(order))) < docs
    return repeated & shard.fits


# -- between shards -----------------------------------------------------------

def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each byte on, where there are so many."""
    base, size, done, total = 0x9E3779B97F4A7C15, 1, 0, None
    block = data.astype(np.uint64) + np.uint64(1)
    while True:
        if length & size:
            if total is None:
                total = block
            else:
                total = total[size:] + block[:len(total) - size] * np.uint64(pow(base, done, 1 << 64))
            done += size
        if done == length:
            return mix(total[:len(data) - length + 1])
        block = block[:-size] * np.uint64(pow(base, size, 1 << 64)) + block[size:]
        size *= 2


class Stretches(NamedTuple):
    """Consecutive strings with one smallest piece; a stretch has fewer strings than a string has bytes."""

    first: np.ndarray
    counts: np.ndarray
    pieces: np.ndarray

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """A key of each whole stretch, from those of its first and last strings."""
        last = strings[self.first + self.counts - 1]
        return mix(strings[self.first] + mix(last + self.counts.astype(np.uint64)))


def _in_slices(data: np.ndarray, width: int, task: Callable) -> np.ndarray:
    """One number for each ``width`` bytes of ``data``, computed in slices that fit in a processor's cache."""
    return np.concatenate([np.empty(0, np.uint64), *(
        task(data[at:at + SLICE + width - 1]) for at in range(0, len(data) - width + 1, SLICE))])


def _strings(shard: Shard, width: int) -> np.ndarray:
    """The key of the string at each byte."""
    return _in_slices(shard.data, width, lambda data: _rolling(data, width))


def _least_pieces(data: np.ndarray, width: int, gram: int) -> np.ndarray:
    """The smallest hash of a ``gram``-byte piece within the ``width`` bytes from each byte on."""
    least, reach, span = _rolling(data, gram), 1, width - gram + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _stretches(shard: Shard, width: int, gram: int) -> Stretches:
    least = _in_slices(shard.data, width, lambda data: _least_pieces(data, width, gram))
    fits = shard.fits[:len(least)]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (fits[1:] != fits[:-1])])[:len(least)]
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(new))
    # Where a text repeats itself, a piece can stay the smallest for long.
    span = width - gram + 1
    pieces = -(-counts // span)
    first = np.repeat(first - (np.cumsum(pieces) - pieces) * span, pieces) + np.arange(pieces.sum()) * span
    counts = np.diff(first, append=len(new))
    first, counts = first[fits[first]], counts[fits[first]]
    return Stretches(first, counts, least[first])


def _members(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of some stretches."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _send(shard: int, keys: np.ndarray, docs: np.ndarray, buckets: int, pieces: np.ndarray | None = None) -> pa.Table:
    """Distinct keys, each with the earliest document that has it, by bucket; those of one piece go to one bucket."""
    order = np.argsort(keys)
    keys, docs, dealt = keys[order], docs[order], (keys if pieces is None else pieces)[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if not len(at):
        return _message.empty_table()
    keys, docs, dealt = keys[at], np.minimum.reduceat(docs, at), dealt[at]
    bucket = (dealt >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    edges = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(keys)]
    rows = []
    for own in (order[s:e] for s, e in zip(edges, edges[1:])):
        # Half a piece's hash is enough to find stretches that may share it.
        half = None if pieces is None else _planes(dealt[own].astype("<u4"))
        rows.append((int(bucket[own[0]]), shard, pack(keys[own]), _planes(docs[own].astype("<i8")), half))
    return pa.table(list(zip(*rows)), schema=_message)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers, compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _numbers(blob: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _meet(kinds: tuple[int, ...]) -> Callable:
    """Tell shards which of their keys are of some ``kinds``."""
    def run(messages: pa.Table) -> pa.Table:
        shards = messages["shard"].to_pylist()
        lists = [unpack(x) for x in messages["keys"].to_pylist()]
        docs = [_numbers(x, "<i8") for x in messages["docs"].to_pylist()]
        every = np.concatenate(lists)
        order = np.argsort(every)
        every, earliest = every[order], np.concatenate(docs)[order]
        at = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        every, earliest, holders = every[at], np.minimum.reduceat(earliest, at), np.diff(at, append=len(every))
        if FIRST in kinds:
            pieces = np.concatenate([_numbers(x, "<u4") for x in messages["pieces"].to_pylist()])[order][at]
            _, piece, stretches = np.unique(pieces, return_inverse=True, return_counts=True)
            several = stretches[piece] > 1
        rows = []
        for shard, own, doc in zip(shards, lists, docs):
            place = np.searchsorted(every, own)
            later = earliest[place] < doc
            for kind in kinds:
                keys = own[holders[place] > 1 if kind == SHARED else later if kind == EARLIER else ~later & several[place]]
                if len(keys):
                    rows.append((shard, kind, pack(keys)))
        return pa.table(list(zip(*rows)) if rows else [[]] * 3, schema=_answer)
    return run


def _told(answers: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpack, answers["keys"].to_pylist())]))


def _among(keys: np.ndarray, told: np.ndarray) -> np.ndarray:
    """Whether each key is in a sorted array; most that are not are ruled out by their last bits."""
    found = np.zeros(len(keys), bool)
    if len(told):
        last = np.uint64((1 << 22) - 1)
        bits = np.zeros(1 << 22, bool)
        bits[told & last] = True
        maybe = np.flatnonzero(bits[keys & last])
        found[maybe] = told[np.minimum(np.searchsorted(told, keys[maybe]), len(told) - 1)] == keys[maybe]
    return found


def remove_earlier_strings(docs: DataFrame, width: int = 50, shards: int | None = None) -> DataFrame:
    """Cut out of ``docs`` (``doc_id``, ``text``) each byte of a ``width``-byte string that an earlier document holds.

    A document is earlier if its ``doc_id`` is smaller; a null is smaller than
    all others, and rows with the same id are not compared. Strings are judged on
    the texts as they are, and none crosses from one text into another.

    Returns one row per input row: ``n_bytes``, ``n_removed``, ``n_spans`` (the
    longest removed runs), the remaining bytes (``kept_text``, which may hold
    parts of characters) and their SHA-256. Other columns are left out. A null
    text is empty; a text shorter than ``width`` loses nothing, and an empty table
    gives an empty result.
    """
    gram = min(GRAM, max(1, width // 2))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    if not shards:
        total = texts.agg(F.sum(F.octet_length("text").cast("long"))).head()[0] or 0
        shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_BYTES))
    dealt = texts.select(part_of("doc_id", shards).alias("shard"), "doc_id", "text")

    def ask_pieces(key: tuple, rows: pa.Table) -> pa.Table:
        found = _stretches(_shard(rows, width), width, gram)
        return _send(key[0].as_py(), found.pieces, np.zeros(len(found.pieces), np.int64), shards)

    def ask_stretches(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows or not answers.num_rows:
            return _message.empty_table()
        shard = _shard(rows, width)
        found = _stretches(shard, width, gram)
        asked = _among(found.pieces, _told(answers))
        keys = found.keys(_strings(shard, width))[asked]
        return _send(key[0].as_py(), keys, shard.docs[found.first[asked]], shards, found.pieces[asked])

    def ask_strings(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows or not answers.num_rows:
            return _message.empty_table()
        shard = _shard(rows, width)
        found, strings = _stretches(shard, width, gram), _strings(shard, width)
        asked = _among(found.keys(strings), _told(answers))
        places = _members(found.first[asked], found.counts[asked])
        return _send(key[0].as_py(), strings[places], shard.docs[places], shards)

    def remove(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        shard = _shard(rows, width)
        repeated = _repeated_within(shard, width) if rows.num_rows else np.zeros(0, bool)
        if answers.num_rows:
            found, strings, told = _stretches(shard, width, gram), _strings(shard, width), _told(answers)
            whole = _among(found.keys(strings), told)
            repeated[_members(found.first[whole], found.counts[whole])] = True
            repeated[:len(strings)] |= _among(strings, told) & shard.fits[:len(strings)]
        return _without(shard, rows["doc_id"], np.flatnonzero(repeated), width)

    def meet(messages: DataFrame, *kinds: int) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(_meet(kinds), ANSWER)

    def tell(answers: DataFrame, task: Callable, schema: str) -> DataFrame:
        return dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(task, schema)

    pieces = meet(dealt.groupBy("shard").applyInArrow(ask_pieces, MESSAGE), SHARED)
    stretches = meet(tell(pieces, ask_stretches, MESSAGE), EARLIER, FIRST)
    strings = meet(tell(stretches.filter(F.col("told") == FIRST), ask_strings, MESSAGE), EARLIER)
    return tell(stretches.filter(F.col("told") == EARLIER).union(strings), remove, RESULT)


def _without(shard: Shard, doc_ids: pa.ChunkedArray, starts: np.ndarray, width: int) -> pa.Table:
    """The texts without the strings at ``starts``."""
    steps = np.zeros(len(shard.data) + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    gone = np.cumsum(steps)[:-1] > 0
    removed = np.append(0, np.cumsum(gone))[shard.bounds]
    begins = gone & ~np.append(False, gone[:-1])
    spans = np.append(0, np.cumsum(begins))[shard.bounds]
    kept = [shard.data[s:e - 1][~gone[s:e - 1]].tobytes() if any_gone else text for text, s, e, any_gone in
            zip(shard.texts, shard.bounds.tolist(), shard.bounds[1:].tolist(), np.diff(removed).tolist())]
    return pa.table([doc_ids, np.diff(shard.bounds) - 1, np.diff(removed), np.diff(spans), kept,
                     [hashlib.sha256(x).hexdigest() for x in kept]], schema=_result)

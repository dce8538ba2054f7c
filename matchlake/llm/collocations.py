"""Phrases whose words occur together far more often than apart, per language.

All contiguous phrases of up to ``DEPTH`` words are counted in suffix trees of
bounded size. The words that suffixes start with are dealt into groups, so that
each group's subtree fits in memory; a word that starts too many suffixes is
extended by the word after it, and again if that is not enough. A scan cuts
every suffix to ``DEPTH`` words and sends it to the group of its prefix, equal
ones together. Each group then builds its subtree on its own: its leaves are
the distinct cut suffixes, and the count of a phrase is the total of the leaves
below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.shared import pack, settled, unpack
from matchlake.llm.words import hash_spans, mix

#: Most words in a phrase.
DEPTH = 3

#: Bytes of text whose equal suffixes are combined before they are sent.
PART_BYTES = 8 << 20

#: Bytes of text for each group, and how many suffixes may share a prefix before it is extended.
GROUP_BYTES, LONG_PREFIX = 12 << 20, 500_000

#: Ends a piece of text; UTF-8 never holds this byte.
END = b"\xff"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + END * 10)

_message = pa.schema([("lang", pa.string()), ("group", pa.int32()), ("words", pa.binary()),
                      ("suffixes", pa.binary()), ("counts", pa.binary())])
_count = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class Suffixes(NamedTuple):
    """Distinct suffixes cut to three words; ``words[0]`` stands for the end of a piece."""

    words: pa.Array
    #: ``(first * len(words) + second) * len(words) + third``, ascending.
    keys: np.ndarray
    counts: np.ndarray


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, ``PART_BYTES`` at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= PART_BYTES:
                yield lang, held.pop(lang)
                del sizes[lang]
    yield from held.items()


def _distinct(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and their total counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    totals = np.diff(at, append=len(keys)) if counts is None else np.add.reduceat(counts, at) if len(at) else counts
    return keys[at], totals


def cut_suffixes(texts: list[bytes]) -> Suffixes:
    """All suffixes of the pieces of some texts."""
    tokens = [END]
    for text in texts:
        tokens += text.translate(_FOLD).replace(END, b" \xff ").split()
        tokens.append(END)
    coded = pa.array(tokens + [END] * (DEPTH - 1), pa.binary()).dictionary_encode()
    ids, size = coded.indices.to_numpy().astype(np.uint64), len(coded.dictionary)
    if size > 1 << 21:
        raise ValueError("too many distinct words in one text")
    first, second, third = ids[:-2], ids[1:-1], ids[2:]
    keys = (first * size + second) * size + third * (second > 0)
    return Suffixes(coded.dictionary, *_distinct(keys[first > 0]))


def _split(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First, second and third word of each suffix."""
    pairs = keys // np.uint64(size)
    return ((pairs // np.uint64(size)).astype(np.int64), (pairs % np.uint64(size)).astype(np.int64),
            (keys % np.uint64(size)).astype(np.int64))


def _phrases(words: pa.Array, *ids: np.ndarray) -> pa.Array:
    parts = [words.take(pa.array(i)).cast(pa.string()) for i in ids]
    return parts[0] if len(parts) == 1 else pc.binary_join_element_wise(*parts, " ")


def _common_prefixes(total_bytes: int) -> Callable:
    """Prefixes of one or two words that take more than their share of ``LONG_PREFIX`` in a part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _parts(batches):
            words, keys, counts = cut_suffixes(texts)
            least = LONG_PREFIX * sum(map(len, texts)) / total_bytes
            size = np.uint64(len(words))
            pairs, of_pair = _distinct(keys // size, counts)
            firsts, of_first = _distinct(pairs // size, of_pair)
            pairs, of_pair = pairs[(of_pair >= least) & (pairs % size > 0)], of_pair[(of_pair >= least) & (pairs % size > 0)]
            firsts, of_first = firsts[of_first >= least], of_first[of_first >= least]
            found = [_phrases(words, firsts.astype(np.int64)),
                     _phrases(words, (pairs // size).astype(np.int64), (pairs % size).astype(np.int64))]
            yield pa.record_batch([pa.array([lang] * (len(firsts) + len(pairs)), pa.string()), pa.concat_arrays(found),
                                   np.concatenate([of_first, of_pair]).astype(np.int64)], schema=_count)
    return run


def _dealt(suffixes: Suffixes, long: set[str], groups: int) -> np.ndarray:
    """The group of each suffix, by its shortest prefix that few enough suffixes share."""
    words, size = suffixes.words, len(suffixes.words)
    first, second, third = _split(suffixes.keys, size)
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + size + 1]
    hashes = hash_spans(np.frombuffer(words.buffers()[2], np.uint8), bounds[:-1], bounds[1:])
    prefix = hashes[first]
    within = {word: i for i, word in enumerate(words.to_pylist())} if long else {}
    known = [[within.get(w.encode(), -1) for w in phrase.split(" ")] for phrase in long]
    extended = np.isin(first, [p[0] for p in known if len(p) == 1])
    prefix[extended] = mix(prefix[extended] + hashes[second[extended]])
    pairs = [p[0] * size + p[1] for p in known if len(p) == 2 and min(p) >= 0]
    extended &= np.isin(first * size + second, pairs)
    prefix[extended] = mix(prefix[extended] + hashes[third[extended]])
    return ((prefix >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)


def _send(long: dict[str, set[str]], groups: int) -> Callable:
    """Suffixes of each part, packed by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _parts(batches):
            suffixes = cut_suffixes(texts)
            group = _dealt(suffixes, long.get(lang, set()), groups)
            order = np.argsort(group, kind="stable")
            ends = np.flatnonzero(np.diff(group[order], append=-1)) + 1
            for members in np.split(order, ends[:-1]):
                if not len(members):
                    continue
                ids = np.stack(_split(suffixes.keys[members], len(suffixes.words)))
                used = np.unique(np.append(ids, 0))
                first, second, third = np.searchsorted(used, ids).astype(np.uint64)
                size = np.uint64(len(used))
                words = b" ".join(suffixes.words.take(pa.array(used)).to_pylist())
                counts = suffixes.counts[members].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.record_batch([[lang], pa.array([group[members[0]]], pa.int32()), [zstandard.compress(words, 1)],
                                       [pack((first * size + second) * size + third)], [zstandard.compress(counts, 1)]],
                                      schema=_message)
    return run


def _subtree(least: int, long: dict[str, set[str]]) -> Callable:
    """Counts of all phrases in one group that reach ``least``, and the group's share of those with long prefixes."""
    def run(messages: pa.Table) -> pa.Table:
        lang = messages["lang"][0].as_py()
        lists = [zstandard.decompress(x).split(b" ") for x in messages["words"].to_pylist()]
        coded = pa.array([END] + [w for words in lists for w in words], pa.binary()).dictionary_encode()
        ids, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        places, size, at = [], len(words), 1
        for own, suffixes in zip(lists, messages["suffixes"].to_pylist()):
            places.append(np.stack([ids[at + x] for x in _split(unpack(suffixes), len(own))]))
            at += len(own)
        first, second, third = np.concatenate(places, axis=1)
        counts = np.concatenate([
            np.ascontiguousarray(np.frombuffer(zstandard.decompress(x), np.uint8).reshape(4, -1).T).view("<u4").ravel()
            for x in messages["counts"].to_pylist()]).astype(np.int64)

        pairs, of = np.unique(first * size + second, return_inverse=True)
        leaves, at_leaf = _distinct(of * size + third, counts)
        below, at_pair = _distinct(leaves // size, at_leaf)
        starts, at_first = _distinct(pairs[below] // size, at_pair)
        pair = pairs[below]
        whole = (leaves % size > 0) & (at_leaf >= least)
        known = pa.array(sorted(long.get(lang, ())), pa.string())
        two, at_two = pair[pair % size > 0], at_pair[pair % size > 0]
        found = [(_phrases(words, starts), at_first), (_phrases(words, two // size, two % size), at_two)]
        found = [(p.filter(keep), n[keep.to_numpy(zero_copy_only=False)]) for p, n in found
                 for keep in [pc.or_(pa.array(n >= least), pc.is_in(p, known))]]
        leaf = pairs[leaves[whole] // size]
        found += [(_phrases(words, leaf // size, leaf % size, leaves[whole] % size), at_leaf[whole]),
                  (pa.array([""]), counts.sum(keepdims=True))]
        phrases, totals = pa.concat_arrays([p for p, _ in found]), np.concatenate([n for _, n in found])
        return pa.table([pa.array([lang] * len(phrases), pa.string()), phrases, totals], schema=_count)
    return run


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to three words that occur ``least`` times.

    The empty phrase has the number of all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    total = max(1, texts.agg(F.sum(F.octet_length("text").cast("long"))).head()[0] or 0)
    groups = -(-total // GROUP_BYTES)
    # At most one prefix of each length for every LONG_PREFIX suffixes.
    long: dict[str, set[str]] = {}
    for row in texts.mapInArrow(_common_prefixes(total), "lang string, phrase string, n long") \
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= LONG_PREFIX).collect():
        long.setdefault(row.lang, set()).add(row.phrase)
    sent = texts.mapInArrow(_send(long, groups), "lang string, group int, words binary, suffixes binary, counts binary")
    return sent.groupBy("lang", "group").applyInArrow(_subtree(least, long), "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == ""))


def find_collocations(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language in ``docs`` (``lang``, ``text``).

    Words are separated by blanks and tabs, and no phrase crosses a line end or
    one of ``.,;:!?``; case is ignored for A to Z. A phrase must occur ``least``
    times. With ``a`` occurrences, it is cut where its score ``1000000 * a * a /
    (l * r)`` is lowest, ``l`` and ``r`` being the occurrences of both parts.
    Phrases inside a longer one that occurs at least ``inside`` percent as often
    are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. A null text is empty, a null language is
    ``und``; rows that repeat count each time, and an empty table has no phrases.
    """
    counted = settled(count_phrases(docs, least))
    words = F.split("phrase", " ")
    size = F.size("words")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    candidates = counted.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).filter(size > 1)
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    left = counted.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1000000).cast("decimal(7,0)"), l * r)
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.filter(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")) \
        .select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start")) \
        .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    totals = counted.filter("phrase = ''").select("lang", "n")
    return kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                F.col("cut.score").cast("long").alias("score"))

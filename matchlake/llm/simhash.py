"""Near duplicates by SimHash fingerprints.

A text's fingerprint has 64 bits; a bit is set when it is set in more than
half of the hashes of the text's word shingles. Texts whose fingerprints
differ in few bits are linked, and linked texts form groups.

Links are found by joining a binary trie of the distinct fingerprints with
itself: pairs of nodes are walked down together, differing bits are added up,
and a pair is dropped as soon as they exceed the budget. To spread the walk,
the bits are cut into six blocks. Fingerprints within ``max_bits`` (at most
4) of each other agree in two blocks at least, so for each of the 15 choices
of two blocks a trie is built whose first levels are these blocks, and each
of its nodes below those levels is a task of its own. A node with very many
fingerprints is cut into cells that are walked against each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import smallest_reachable
from matchlake.llm.shared import settled

#: The blocks of a fingerprint: first bit and width.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Fingerprints of a trie node that are walked in one go.
CELL = 1024
#: Possible pairs in the cells that a task walks at once.
PAIRS = 1 << 22

SEED = 42


def fingerprint(text: bytes, words_each: int) -> int:
    """The SimHash of a text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_each, len(words)) - 1
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    shingles = [joined[a:b] for a, b in zip(starts.tolist(), ends[last:].tolist())]
    hashes = np.fromiter(map(digest, shingles), np.uint64, len(shingles))
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes())


def _fingerprints(words_each: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py() or b"", words_each) for x in batch.column(1)]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "bits"])
    return run


def walk(prints: np.ndarray, bounds: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions within ``max_bits`` of each other, both in the same cell.

    ``bounds`` cuts ``prints`` into cells, each sorted. A node is a range of
    positions that share their leading bits; all cells are walked at once.
    """
    a = b = np.stack([bounds[:-1], bounds[1:]])
    errors = np.zeros(a.shape[1], np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(64):
        single = (a[1] - a[0] == 1) & (b[1] - b[0] == 1)
        done.append((a[0, single], b[0, single]))
        a, b, errors = a[:, ~single], b[:, ~single], errors[~single]
        if not len(errors):
            break
        half_a, half_b = (_halves(prints, x, bit) for x in (a, b))
        pairs = [(x, y, errors + (i != j)) for i, x in enumerate(half_a) for j, y in enumerate(half_b)]
        a, b = (np.concatenate([p[k] for p in pairs], axis=1) for k in (0, 1))
        errors = np.concatenate([p[2] for p in pairs])
        keep = (errors <= max_bits) & (a[0] < a[1]) & (b[0] < b[1]) & (a[0] <= b[0])
        a, b, errors = a[:, keep], b[:, keep], errors[keep]
    done.append((a[0], b[0]))
    x, y = (np.concatenate([d[k] for d in done]) for k in (0, 1))
    near = (x < y) & (np.bitwise_count(prints[x] ^ prints[y]) <= max_bits)
    return x[near], y[near]


def _halves(prints: np.ndarray, nodes: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Both children of each node."""
    ones = np.concatenate([[0], np.cumsum(prints >> np.uint64(63 - bit) & np.uint64(1)).astype(np.int64)])
    middle = nodes[1] - (ones[nodes[1]] - ones[nodes[0]])
    return np.stack([nodes[0], middle]), np.stack([middle, nodes[1]])


def _forest(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[x], root[y])
        following = root.copy()
        np.minimum.at(following, root[x], low)
        np.minimum.at(following, root[y], low)
        following = following[following]
        if (following == root).all():
            return root
        root = following


def _links(max_bits: int) -> Callable:
    """Links inside each cell: one for each fingerprint that has a smaller one within reach."""
    def linked(cells: pa.ListArray) -> pa.RecordBatch:
        bounds = cells.offsets.to_numpy() - cells.offsets[0].as_py()
        prints = cells.flatten().to_numpy().view(np.uint64)
        prints = prints[np.lexsort((prints, np.repeat(np.arange(len(cells)), np.diff(bounds))))]
        root = _forest(len(prints), *walk(prints, bounds, max_bits))
        hung = np.flatnonzero(root != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (hung, root[hung])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0)
            pairs = np.cumsum(np.diff(cells.offsets.to_numpy()).astype(np.int64) ** 2)
            cuts = np.flatnonzero(np.diff(pairs // PAIRS, prepend=0)).tolist()
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                if end > start:
                    yield linked(cells.slice(start, end - start))
    return run


def near_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (``bits``) within ``max_bits``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("two equal blocks are certain up to 4 differing bits only")
    keys = []
    for i, (x, y) in enumerate(combinations(BLOCKS, 2)):
        cut = [F.shiftrightunsigned("bits", 64 - at - width).bitwiseAND((1 << width) - 1) for at, width in (x, y)]
        keys.append(F.shiftleft(F.shiftleft(F.lit(i).cast("long"), 11).bitwiseOR(cut[0]), 11).bitwiseOR(cut[1]))
    nodes = prints.select("bits", F.explode(F.array(*keys)).alias("node"))
    crowded = nodes.groupBy("node").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells")).filter("cells > 1")
    placed = nodes.join(crowded, "node", "left").withColumn("cells", F.coalesce("cells", F.lit(1))) \
        .withColumn("cell", F.pmod(F.xxhash64("bits"), F.col("cells")).cast("int"))
    packed = placed.groupBy("node", "cell", "cells").agg(F.collect_list("bits").alias("side"))
    alone = packed.filter(F.size("side") > 1).select("side")
    left = packed.select("node", "side", "cell", F.explode(F.sequence(F.col("cell"), F.col("cells") - 1)).alias("other"))
    right = packed.filter("cells > 1").select("node", F.col("cell").alias("other"), F.col("side").alias("right"))
    across = left.filter("cell < other").join(right, ["node", "other"]).select(F.concat("side", "right").alias("side"))
    return alone.union(across).mapInArrow(_links(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts of
    fewer than ``words_each`` words are one shingle; null and blank texts have
    fingerprint zero and are linked like any other. Repeated rows stay, in one
    group. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    prints = settled(texts.mapInArrow(_fingerprints(words_each), "doc_id long, bits long"))
    distinct = settled(prints.groupBy("bits").agg(F.min("doc_id").alias("least")))
    found = near_prints(distinct.select("bits"), max_bits)
    ids = found.join(distinct.select(F.col("bits").alias("a"), F.col("least").alias("x")), "a") \
        .join(distinct.select(F.col("bits").alias("b"), F.col("least").alias("y")), "b") \
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    groups = smallest_reachable(ids)
    named = distinct.join(groups, distinct.least == groups.id, "left") \
        .select("bits", F.coalesce("component", "least").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

"""Encoding texts to the pieces of a SentencePiece BPE model, and back.

Texts are cut before each run of spaces, which no piece crosses, and every
distinct segment is encoded once per task. The segments of a batch are joined
into one byte string with a suffix array; a binary search finds for every
piece of the vocabulary the range of suffixes that start with it. The ranges
give all edges (position, length, piece), which are put in order of position
and then relaxed: in each segment the best-scored pair of neighbours that
forms an edge merges, leftmost first, until no edge is left. That order is
what byte-pair models prescribe; the shortest path of a unigram model would
give other pieces.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

#: Segments of more bytes are relaxed one by one with a queue.
LONG = 64
#: Bytes of new segments that are indexed together.
INDEX_BYTES = 1 << 19
#: Encoded segments that a task remembers.
REMEMBERED = 1 << 20

#: The space symbol of piece vocabularies.
SPACE_SYMBOL = "▁".encode()
NONE = np.int32(2**31 - 1)
#: Ends each segment in the index; UTF-8 never holds it.
END = 0xFF
_SEGMENT = re.compile(rb" +[^ ]*")


class Vocabulary(NamedTuple):
    """Pieces sorted by bytes, their ids and merge order; ids of single bytes; the bytes of each id."""

    pieces: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    of_byte: list[int]
    text: list[bytes]


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    text, of_byte, normal = [], [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).encode().replace(SPACE_SYMBOL, b" ")
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            of_byte[value] = i
            piece = bytes([value])
        elif model.is_control(i) or model.is_unknown(i):
            piece = b""
        else:
            normal.append((piece, i, -model.get_score(i)))
            if b" " in piece.lstrip(b" "):
                raise ValueError(f"piece {i} holds a space after other text, so texts can't be cut at spaces")
        text.append(piece)
    normal.sort()
    scores = np.array([x[2] for x in normal])
    order = np.unique(scores, return_inverse=True)[1].astype(np.int32)
    return Vocabulary(np.array([x[0] for x in normal]), np.array([x[1] for x in normal], np.int32), order, of_byte, text)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in order of the ``depth`` bytes or more that follow them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    rank = np.zeros(len(data), np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[i:i + len(data)]
    known = 8
    while True:
        order = np.argsort(rank, kind="stable")
        if known >= depth:
            return order
        fresh = np.empty(len(data), np.uint64)
        fresh[order] = np.cumsum(np.diff(rank[order], prepend=rank[order[:1]]) != 0) + 1
        rank = fresh << np.uint64(32)
        rank[:-known] |= fresh[known:]
        known *= 2


def edges(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """For each position and length, the entry of the piece that lies there, else -1."""
    width = vocabulary.pieces.dtype.itemsize
    order = suffix_array(data, width)
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[order].view(f"S{width}").reshape(-1)
    last = np.char.ljust(vocabulary.pieces, width, b"\xff")
    low, high = np.searchsorted(suffixes, vocabulary.pieces), np.searchsorted(suffixes, last, "right")
    counts = high - low
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    table = np.full((len(data) + 1, width + 1), -1, np.int32)
    entries = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    table[order[at], np.char.str_len(vocabulary.pieces)[entries]] = entries
    return table


def relax(starts: np.ndarray, data: np.ndarray, table: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Merge neighbours in all segments at once; returns where the final tokens start.

    Every segment ends with a separator byte, which is a token that no edge crosses.
    """
    done = [np.empty(0, np.int64)]
    while len(starts):
        width = starts[2:] - starts[:-2]
        entry = np.where(width < table.shape[1], table[starts[:-2], np.minimum(width, table.shape[1] - 1)], -1)
        rank = np.append(np.where(entry >= 0, order[entry], NONE), [NONE, NONE])
        first = np.append(0, np.flatnonzero(data[starts] == END)[:-1] + 1)
        best, counts = np.minimum.reduceat(rank, first), np.diff(first, append=len(rank))
        active = np.repeat(best < NONE, counts)
        done.append(starts[~active])
        at = np.flatnonzero(active & (rank == np.repeat(best, counts)))
        at = at[np.diff(np.repeat(np.arange(len(first)), counts)[at], prepend=-1) != 0]
        active[at + 1] = False
        starts = starts[active]
    return np.sort(np.concatenate(done))


def relax_long(starts: np.ndarray, table: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The same for one segment of any length, with the possible merges in a queue."""
    at, n = starts.tolist(), len(starts) - 1
    after, before, alive = list(range(1, n + 2)), list(range(-1, n)), [True] * n
    queue: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n:
            width = at[after[after[i]]] - at[i]
            if width < table.shape[1] and (entry := int(table[at[i], width])) >= 0:
                heapq.heappush(queue, (int(order[entry]), i, width))

    for i in range(n):
        offer(i)
    while queue:
        _, i, width = heapq.heappop(queue)
        if alive[i] and after[i] < n and at[after[after[i]]] - at[i] == width:
            gone = after[i]
            alive[gone], after[i] = False, after[gone]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
    return starts[:-1][np.array(alive, bool)]


def encode_segments(segments: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """The piece ids of each segment."""
    data = np.frombuffer(b"".join(s + b"\xff" for s in segments), np.uint8)
    table = edges(data, vocabulary)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    ends = np.cumsum([len(s) + 1 for s in segments])
    cuts = np.searchsorted(starts, ends)
    is_long = np.diff(ends, prepend=0) > LONG
    short = np.repeat(~is_long, np.diff(cuts, prepend=0))
    tokens = [relax(starts[short], data, table, vocabulary.order)]
    for i in np.flatnonzero(is_long):
        own = starts[cuts[i - 1] if i else 0:cuts[i]]
        tokens += [relax_long(own, table, vocabulary.order), own[-1:]]
    at = np.sort(np.concatenate(tokens))
    width = np.diff(at, append=len(data))
    entry = np.where(width < table.shape[1], table[at, np.minimum(width, table.shape[1] - 1)], -1)
    # A character that is no piece becomes one id for each of its bytes.
    counts = np.where(entry >= 0, 1, width) * (data[at] != END)
    source = np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    ids = np.where(np.repeat(entry, counts) >= 0, vocabulary.ids[np.repeat(entry, counts)],
                   np.array(vocabulary.of_byte, np.int32)[data[np.minimum(source, len(data) - 1)]]).tolist()
    bounds = np.append(0, np.cumsum(counts)[data[at] == END]).tolist()
    return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


class Codec:
    """Encodes and decodes texts, and remembers the segments it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes, list[int]] = {}

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        cut = [_SEGMENT.findall(b" " + t.replace(SPACE_SYMBOL, b" ")) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new, size = [], 0
        for segment in set(chain.from_iterable(cut)).difference(self.known):
            new.append(segment)
            size += len(segment)
            if size > INDEX_BYTES:
                self._learn(new)
                new, size = [], 0
        self._learn(new)
        look = self.known.__getitem__
        return [list(chain.from_iterable(map(look, segments))) for segments in cut]

    def _learn(self, segments: list[bytes]) -> None:
        if segments:
            self.known.update(zip(segments, encode_segments(segments, self.vocabulary)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.text.__getitem__, ids))[1:]


def _coded(vocabulary, texts_each: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, texts_each):
                part = batch.slice(at, texts_each)
                place = part.schema.get_field_index("text")
                texts = [x or b"" for x in part.column(place).to_pylist()]
                ids = codec.encode(texts)
                decoded = [codec.decode(x) for x in ids]
                columns = [*part.columns[:place], pa.array(decoded, pa.binary()), *part.columns[place + 1:],
                           pa.array(ids, pa.list_(pa.int32())), pa.array([a == b for a, b in zip(texts, decoded)])]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "token_ids", "exact"])
    return run


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``exact``; ``text`` is what the ids decode to.

    ``exact`` says whether decoding gave the very text back; only texts that
    hold the vocabulary's own space symbol lose it to a plain space. Null and
    empty texts have no tokens and become empty. Other columns and repeated
    rows stay as they are; columns named like the new ones are replaced. An
    empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "exact")]
    frame = docs.select(*kept).withColumn("text", F.col("text").cast("binary"))
    schema = StructType([*frame.schema, StructField("token_ids", ArrayType(IntegerType())), StructField("exact", BooleanType())])
    return frame.mapInArrow(_coded(vocabulary, 256), schema).withColumn("text", F.col("text").cast("string")) \
        .withColumn("n_tokens", F.size("token_ids").cast("long"))

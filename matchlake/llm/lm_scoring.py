"""Scores of texts under a hashed maximum-entropy language model.

The softmax is factored by word class: the most frequent words are classes of
their own, all others fall into classes by their last two letters. A class
depends on hashed features of what stands before: the previous word, the one
before it (a skip feature), and both together. A word depends on its class.

Classes are few, so all contexts of the training corpus fit in counts of a
fixed size, gathered from every training text. Gradients over these counts
are computed in tasks and added up for each update.

Features of the words themselves then refine this model: a word after the word
two back, after the one before, and after both. Each of these three steps takes
the distribution closest to the one so far in which every word seen in a
context has its smoothed share there. Contexts don't overlap within a step, so
this maximum-entropy solution has a closed form and needs no gradients.

Words and their features grow with the corpus and stay distributed: parts of
the texts ask for the counts that they need. A part knows its own counts, so it
is told only what the others add to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.shared import by_bucket, count_parts, fresh_path, pack, part_of, settled, unpack
from matchlake.llm.words import buffers, hash_spans, mix, word_bounds

#: Classes of single frequent words, and classes by last letters.
FREQUENT, TAILS = 64, 64
CLASSES = FREQUENT + TAILS
#: The class before a text begins, as a context.
START = CLASSES
CONTEXTS = CLASSES + 1
#: Hashed features of word pairs.
PAIR_FEATURES = 4096
#: The token that ends every text.
END = np.uint64(0x656E64 << 32)

UPDATES = 12
PULL = 1.0
#: Tasks that compute the gradient of an update. Their work and what they send have a fixed size.
GRADIENT_TASKS = 4

#: Bits of a word feature's key that tell the word. Those before them tell its context and grow with the corpus.
WORD_BITS = 20
#: Words that have low codes in features, which pack better: at most so many, and so many of a bucket.
RANKED, BUCKET_RANKED = 1 << 14, 512
#: What a word's count in a context loses to the model so far, and what that model counts for besides.
DISCOUNT, STRENGTH = 0.75, 4.0

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

COUNTS = "bucket int, keys binary, counts binary, tokens long, words long, once long, mass array<long>, top_keys array<long>, top_counts array<long>"


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all words and text ends, some texts at a time, and each text's first token.

    The low bits of a key are the class by last letters.
    """
    for data, bounds in buffers(texts):
        data = _LOWER[data]
        starts, ends, first = word_bounds(data, bounds)
        tail = data[ends - 1].astype(np.uint64) << np.uint64(8) | np.where(ends - starts > 1, data[ends - 2], 0).astype(np.uint64)
        keys = hash_spans(data, starts, ends) & ~np.uint64(TAILS - 1) | mix(tail) & np.uint64(TAILS - 1)
        texts_here = np.arange(len(bounds) - 1)
        out = np.full(len(keys) + len(texts_here), END)
        out[np.arange(len(keys)) + np.repeat(texts_here, np.diff(first))] = keys
        yield out, first + np.arange(len(first))


def _packed_counts(counts: np.ndarray) -> bytes:
    """Counts by byte planes, as most are small; each plane is compressed by itself, as they differ much."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=8 * len(counts))
    planes = [stream.compress((counts >> (8 * i)).astype(np.uint8).tobytes()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
              for i in range(8)]
    return b"".join(planes) + stream.flush()


def _unpacked_counts(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view("<i8")


def _count_words(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [np.unique(keys, return_counts=True) for keys, _ in tokens(batch.column(0))]
            keys, counts = _summed([k for k, _ in counted], [c for _, c in counted])
            rows = [(b, pack(keys[s]), _packed_counts(counts[s])) for b, s in by_bucket(keys, buckets)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["bucket", "keys", "counts"])
    return run


def _add_counts(key: tuple, rows: pa.Table) -> pa.Table:
    """All counts of a bucket, with its totals and its most frequent words."""
    keys, counts = _summed([unpack(x) for x in rows["keys"].to_pylist()], [_unpacked_counts(x) for x in rows["counts"].to_pylist()])
    top = np.lexsort((keys, -counts))[:BUCKET_RANKED]
    mass = np.bincount((keys & np.uint64(TAILS - 1)).astype(np.int64), counts + 1, TAILS).astype(np.int64)
    values = [key[0].as_py(), pack(keys), _packed_counts(counts), int(counts.sum()), len(keys), int((counts == 1).sum()),
              mass.tolist(), keys[top].view(np.int64).tolist(), counts[top].tolist()]
    types = [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 3, *[pa.list_(pa.int64())] * 3]
    names = [x.split()[0] for x in COUNTS.split(", ")]
    return pa.table([pa.array([v], t) for v, t in zip(values, types)], names)


def classes(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of each key; ``frequent`` is sorted."""
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, at, FREQUENT + (keys & np.uint64(TAILS - 1)).astype(np.int64))


def contexts(kinds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes, or keys, one and two tokens back."""
    start = np.array([START], kinds.dtype)
    before = np.concatenate([start, kinds[:-1]])
    before[first[:-1]] = START
    skipped = np.concatenate([start, before[:-1]])
    skipped[first[:-1]] = START
    return before, skipped


def _count_contexts(frequent: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * CONTEXTS * CLASSES, np.int64)
        for batch in batches:
            for keys, first in tokens(batch.column(0)):
                kinds = classes(keys, frequent)
                before, skipped = contexts(kinds, first)
                total += np.bincount((before * CONTEXTS + skipped) * CLASSES + kinds, minlength=len(total))
        rows = total.reshape(CONTEXTS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(CONTEXTS), pa.int32()), pa.array([_packed_counts(x) for x in rows], pa.binary())], ["before", "counts"])
    return run


def _add_contexts(key: tuple, rows: pa.Table) -> pa.Table:
    total = np.zeros(CONTEXTS * CLASSES, np.int64)
    for blob in rows["counts"]:
        total += _unpacked_counts(blob.as_py())
    return pa.table([pa.array([key[0].as_py()], pa.int32()), pa.array([_packed_counts(total)], pa.binary())], ["before", "counts"])


def pair_feature(before: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    return (mix((before * CONTEXTS + skipped).astype(np.uint64)) % np.uint64(PAIR_FEATURES)).astype(np.int64)


def features(before: int) -> list[np.ndarray]:
    """Rows of the weights that are active after ``before``, for each skipped class."""
    skipped = np.arange(CONTEXTS)
    return [np.zeros(CONTEXTS, np.int64), np.full(CONTEXTS, 1 + before), 1 + CONTEXTS + skipped,
            1 + 2 * CONTEXTS + pair_feature(np.full(CONTEXTS, before), skipped)]


def chances(weights: np.ndarray, before: int) -> np.ndarray:
    """The chance of each class after ``before``, for each skipped class."""
    logits = sum(weights[f] for f in features(before))
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _gradients(weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve = np.zeros_like(weights), np.zeros_like(weights)
        for batch in batches:
            for before, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = _unpacked_counts(blob).reshape(CONTEXTS, CLASSES)
                chance, total = chances(weights, before), seen.sum(axis=1, keepdims=True)
                for f in features(before):
                    np.add.at(slope, f, seen - total * chance)
                    np.add.at(curve, f, total * chance * (1 - chance))
        yield pa.RecordBatch.from_arrays([pa.array([x.astype("<f4").tobytes()], pa.binary()) for x in (slope, curve)], ["slope", "curve"])
    return run


def fit(counted: DataFrame) -> np.ndarray:
    """Weights after some updates, each from the gradient over all counts."""
    weights = np.zeros((1 + 2 * CONTEXTS + PAIR_FEATURES, CLASSES))
    counted = counted.coalesce(GRADIENT_TASKS)
    for _ in range(UPDATES):
        slope, curve = np.zeros_like(weights), np.zeros_like(weights)
        for row in counted.mapInArrow(_gradients(weights.copy()), "slope binary, curve binary").collect():
            slope += np.frombuffer(row.slope, "<f4").reshape(weights.shape)
            curve += np.frombuffer(row.curve, "<f4").reshape(weights.shape)
        # Four features are active at a time, so each takes a quarter of the step.
        weights += np.clip((slope - PULL * weights) / (4 * (curve + PULL)), -2, 2)
    return weights


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each part in a batch, packed together."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    for batch in batches:
        order = np.argsort(batch.column("part").to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        parts, starts = np.unique(batch.column("part").to_numpy(), return_index=True)
        packed = []
        for start, end in zip(starts, [*starts[1:], len(order)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch.slice(start, end - start))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], ["part", "packed"])


def _unpacked_texts(packed: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed]).combine_chunks()


def _distinct(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and how often each occurs."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *keys]), return_counts=True)


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in ``known``. Sorted keys are looked up many times faster than random ones."""
    order, at = np.argsort(keys), np.empty(len(keys), np.int64)
    at[order] = np.searchsorted(known, keys[order])
    return at


def _distinct_words(texts: pa.Table) -> np.ndarray:
    return _distinct([k for k, _ in tokens(texts["text"].combine_chunks())])[0]


def _ask(buckets: int) -> Callable:
    def run(key: tuple, docs: pa.Table) -> pa.Table:
        keys = _distinct_words(_unpacked_texts(docs["packed"]))
        rows = [(b, key[0].as_py(), pack(keys[s])) for b, s in by_bucket(keys, buckets)]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))], ["bucket", "part", "keys"])
    return run


def _answer(key: tuple, asked: pa.Table, counted: pa.Table) -> pa.Table:
    """The counts of the keys that each part asks for, in their order; unknown words have none."""
    known, counts = np.array([~np.uint64(0)]), np.zeros(1, np.int64)
    if counted.num_rows:
        known, counts = unpack(counted["keys"][0].as_py()), _unpacked_counts(counted["counts"][0].as_py())
    rows = []
    for part, blob in zip(asked["part"].to_pylist(), asked["keys"].to_pylist()):
        keys = unpack(blob)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        rows.append((part, key[0].as_py(), _packed_counts(np.where(known[at] == keys, counts[at], 0))))
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary()))],
                    ["part", "bucket", "counts"])


def context_bits(n: int) -> int:
    """Leading bits that tell the contexts of ``n`` training tokens apart, but for a few in a hundred."""
    return min(n.bit_length() + 4, 64 - WORD_BITS)


def word_codes(ranked: np.ndarray) -> np.ndarray:
    """A code for each hash of ``WORD_BITS``, one to one; those of ``ranked`` words, the most frequent first, have the lowest."""
    place = np.full(1 << WORD_BITS, len(ranked))
    np.minimum.at(place, mix(ranked) >> np.uint64(64 - WORD_BITS), np.arange(len(ranked)))
    codes = np.empty(len(place), np.uint64)
    codes[np.argsort(place, kind="stable")] = np.arange(len(place), dtype=np.uint64)
    return codes


def word_features(keys: np.ndarray, first: np.ndarray, bits: int, codes: np.ndarray) -> list[np.ndarray]:
    """Keys of each word after the one two back, after the one before, and after both."""
    before, skipped = contexts(keys, first)
    word = codes[mix(keys) >> np.uint64(64 - WORD_BITS)] << np.uint64(64 - WORD_BITS - bits)
    far = mix(skipped + np.uint64(1))
    return [_context(c, bits) | word for c in (far, mix(before + np.uint64(2)), mix(far + before))]


def _context(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys >> np.uint64(64 - bits) << np.uint64(64 - bits)


def _summed(keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their total counts."""
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    together, added = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(together, kind="stable")
    together = together[order]
    at = np.flatnonzero(np.diff(together, prepend=~together[:1]))
    return together[at], np.add.reduceat(added[order], at)


def _own_features(texts: pa.Table, bits: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a part's word features, sorted, with their counts in its training texts."""
    found = []
    for learn in (True, False):
        own = texts.filter(pc.equal(texts["learn"], learn))["text"].combine_chunks()
        keys, counts = _distinct([f for k, first in tokens(own) for f in word_features(k, first, bits, codes)])
        found.append((keys, counts * learn))
    return _summed(*zip(*found))


def _count_features(buckets: int, bits: int, ranked: np.ndarray) -> Callable:
    """Counts of a part's word features in its training texts; those of other texts only are asked for with 0."""
    def run(key: tuple, docs: pa.Table) -> pa.Table:
        keys, counts = _own_features(_unpacked_texts(docs["packed"]), bits, word_codes(ranked))
        rows = [(b, key[0].as_py(), _packed_features(keys[s], bits), _packed_counts(counts[s])) for b, s in by_bucket(_context(keys, bits), buckets)]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.list_(pa.binary()), pa.binary()))],
                        ["bucket", "part", "keys", "counts"])
    return run


def _context_starts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where the keys of each context start."""
    known = _context(keys, bits)
    return np.flatnonzero(np.diff(known, prepend=~known[:1]))


def _packed_features(keys: np.ndarray, bits: int) -> list[bytes]:
    """Gaps between contexts, how many words each has, and the gaps between the codes of these."""
    starts = _context_starts(keys, bits)
    codes = keys << np.uint64(bits) >> np.uint64(64 - WORD_BITS)
    steps = np.diff(codes, prepend=np.uint64(0))
    steps[starts] = codes[starts]
    return [_packed_counts(x) for x in (np.diff(keys[starts] >> np.uint64(64 - bits), prepend=np.uint64(0)), np.diff(starts, append=len(keys)), steps)]


def _unpacked_features(packed: list[bytes], bits: int) -> np.ndarray:
    gaps, sizes, steps = map(_unpacked_counts, packed)
    codes, starts = np.cumsum(steps), np.cumsum(sizes) - sizes
    codes -= np.repeat(codes[starts] - steps[starts], sizes)
    known = np.repeat(np.cumsum(gaps), sizes).astype(np.uint64)
    return known << np.uint64(64 - bits) | codes.astype(np.uint64) << np.uint64(64 - WORD_BITS - bits)


def _context_totals(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Distinct words of each context, and how many more tokens it has."""
    distinct = np.add.reduceat((counts > 0).astype(np.int64), starts)
    return np.stack([distinct, np.add.reduceat(counts, starts) - distinct])


def _total_features(bits: int) -> Callable:
    """What other parts add to the counts of a part's features, and to the totals of their contexts, in the order of its keys."""
    def run(key: tuple, asked: pa.Table) -> pa.Table:
        own = [(_unpacked_features(k, bits), _unpacked_counts(c)) for k, c in zip(asked["keys"].to_pylist(), asked["counts"].to_pylist())]
        keys, counts = _summed([k for k, _ in own], [c for _, c in own])
        starts = _context_starts(keys, bits)
        totals = _context_totals(counts, starts)
        rows = []
        for part, (own_keys, own_counts) in zip(asked["part"].to_pylist(), own):
            at, own_starts = np.searchsorted(keys, own_keys), _context_starts(own_keys, bits)
            context = np.searchsorted(starts, at[own_starts], "right") - 1
            rows.append((part, key[0].as_py(), _packed_counts(counts[at] - own_counts),
                         _packed_counts((totals[:, context] - _context_totals(own_counts, own_starts)).reshape(-1))))
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                        ["part", "bucket", "counts", "contexts"])
    return run


def _shares(keys: np.ndarray, counts: np.ndarray, answers: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The share that each feature of a part keeps for its word, and what its context leaves to the model so far."""
    starts = _context_starts(keys, bits)
    added = [_unpacked_counts(x).reshape(2, -1) for x in answers["contexts"].to_pylist()]
    distinct, more = np.repeat(_context_totals(counts, starts) + np.concatenate(added, axis=1), np.diff(starts, append=len(keys)), axis=1)
    counts = counts + np.concatenate([_unpacked_counts(x) for x in answers["counts"].to_pylist()])
    n = distinct + more
    kept = np.maximum(counts - DISCOUNT, 0) / (n + STRENGTH)
    return kept.astype(np.float32), ((DISCOUNT * distinct + STRENGTH) / (n + STRENGTH)).astype(np.float32)


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _score(frequent: np.ndarray, weights: np.ndarray, mass: np.ndarray, n: int, v: int, new: float, bits: int, ranked: np.ndarray) -> Callable:
    """``mass``: what the counts of a class's words, each and one, add up to; ``new``: the chance of an unknown word."""
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        table = np.stack([np.log10(chances(weights, b)) for b in range(CONTEXTS)])
        texts, answers = _unpacked_texts(docs["packed"]), answers.sort_by("bucket")
        codes = word_codes(ranked)
        feature_keys, own = _own_features(texts, bits, codes)
        kept, left = _shares(feature_keys, own, answers.filter(pc.is_valid(answers["contexts"])), bits)
        words = _distinct_words(texts)
        counts = np.concatenate([_unpacked_counts(x) for x in answers.filter(pc.is_null(answers["contexts"]))["counts"].to_pylist()])
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for keys, first in tokens(texts["text"].combine_chunks()):
            count = counts[_places(words, keys)]
            kinds = classes(keys, frequent)
            plain = np.log10(count + 1)
            chance = table[(*contexts(kinds, first), kinds)] + plain - np.log10(mass[kinds]) + np.log10(1 - new)
            chance = 10 ** np.where(count > 0, chance, np.log10(new))
            for feature in word_features(keys, first, bits, codes):
                at = _places(feature_keys, feature)
                chance = kept[at] + left[at] * chance
            for column, x in zip(columns[1:], (count > 0, plain - np.log10(n + v + 1), np.log10(chance))):
                column.append(np.add.reduceat(x.astype(float), first[:-1]))
            columns[0].append(np.diff(first))
        total, seen, base, score = map(np.concatenate, columns)
        return pa.table([texts["doc_id"], total.astype(np.int64), seen.astype(np.int64), base, score],
                        [x.split()[0] for x in SCORES.split(", ")])
    return run


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) by a model of those that ``learn_from`` picks.

    Tokens are lower-cased words and one end. Returns ``n_tokens``, ``n_known``
    (tokens that training texts hold), ``train_tokens``, ``base_score`` (a
    unigram model with one added to each count) and ``score``, both as log10
    of the text's probability; unknown words count as one event.

    Null and empty texts are a single end. Repeated rows count and are scored
    each. Without training texts, both scores are those of an unknown word for
    each token. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    parts = count_parts(texts)
    training = texts.filter(learn_from).select("text")
    path = fresh_path(spark, "word-counts")
    training.mapInArrow(_count_words(parts), "bucket int, keys binary, counts binary") \
        .groupBy("bucket").applyInArrow(_add_counts, COUNTS).write.parquet(path)
    counted = spark.read.schema(COUNTS).parquet(path)
    n, v, once = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("words"), F.sum("once")).head())
    by_tail = counted.select(F.posexplode("mass")).groupBy("pos").agg(F.sum("col").alias("mass")).collect()
    top = counted.select(F.explode(F.arrays_zip("top_keys", "top_counts")).alias("top")).select("top.*") \
        .orderBy(F.desc("top_counts"), "top_keys").limit(RANKED).collect()
    top = [(r.top_keys % (1 << 64), r.top_counts) for r in top] or [(int(END), 0)]
    ranked = np.array([k for k, _ in top], np.uint64)
    top = sorted(top[:FREQUENT])
    frequent = np.array([k for k, _ in top], np.uint64)
    mass = np.ones(CLASSES)
    for r in by_tail:
        mass[FREQUENT + r.pos] = r.mass
    for i, (key, count) in enumerate(top):
        mass[i] = count + 1
        mass[FREQUENT + key % TAILS] -= count + 1 if count else 0
    mass = np.maximum(mass, 1)

    seen = settled(training.mapInArrow(_count_contexts(frequent), "before int, counts binary")
                   .groupBy("before").applyInArrow(_add_contexts, "before int, counts binary"))
    bits = context_bits(n)
    scorer = _score(frequent, fit(seen), mass, n, v, (once + 1) / (n + 2), bits, ranked)
    dealt = texts.select(part_of("doc_id", parts).alias("part"), "doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learn")) \
        .mapInArrow(_packed_texts, "part int, packed binary")
    asked = dealt.groupBy("part").applyInArrow(_ask(parts), "bucket int, part int, keys binary")
    answers = asked.groupBy("bucket").cogroup(counted.select("bucket", "keys", "counts").groupBy("bucket")) \
        .applyInArrow(_answer, "part int, bucket int, counts binary")
    features = dealt.groupBy("part").applyInArrow(_count_features(parts, bits, ranked), "bucket int, part int, keys array<binary>, counts binary") \
        .groupBy("bucket").applyInArrow(_total_features(bits), "part int, bucket int, counts binary, contexts binary")
    answers = answers.unionByName(features, allowMissingColumns=True)
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(scorer, SCORES) \
        .withColumn("train_tokens", F.lit(n).cast("long"))

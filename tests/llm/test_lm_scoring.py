import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from matchlake.llm.lm_scoring import (_packed_counts, _packed_features, _total_features, _unpacked_counts, _unpacked_features,
                                      score_texts, word_codes, word_features)
from matchlake.llm.shared import pack


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_is_exact_and_the_model_beats_it_on_held_out_texts(spark):
    rng = random.Random(5)
    tongues = [[f"{a}{b}{end}" for a in "bdfg" for b in ("", "al", "or", "ist") for end in ends] for ends in (("en", "er"), ("os", "ar"))]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "É é"), (3, "É é"), (4, "long " * 60_000)]
    for i in range(5, 600):
        words = rng.choice(tongues)
        rows.append((i, " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(40))) + rng.choice(["", f" new{i}"])))
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, keys string")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    got = score_texts(df, learn).collect()
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        want = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
    out = [r for r in got if held(r.doc_id)]
    assert sum(r.score for r in out) > 0.9 * sum(r.base_score for r in out)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(df.limit(0), F.lit(True)).count() == 0
    row = score_texts(df, F.lit(False)).head()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0


def test_the_order_of_rare_words_counts(spark):
    # Invented words: all end alike, and each always follows the same one.
    words = [f"{a}{b}{c}en" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rng = random.Random(3)
    rows = []
    for i in range(900):
        at = rng.randrange(len(words) - 6)
        rows.append((i, " ".join(words[at:at + 6])))
    ordered, swapped = words[100:106], [words[i] for i in (100, 102, 101, 104, 103, 105)]
    rows += [(1000, " ".join(ordered)), (1001, " ".join(swapped))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(df, F.col("doc_id") < 1000).collect()}
    assert math.isclose(got[1000].base_score, got[1001].base_score)
    assert got[1000].score > got[1001].score + 3


def test_packed_features_are_those_packed():
    rng = np.random.default_rng(7)
    words = np.unique(rng.integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2))
    ranked = words[rng.permutation(len(words))[:300]]
    keys = words[np.minimum(rng.zipf(1.3, 40_000), len(words)) - 1]
    for bits in (6, 31, 44):
        features = np.unique(np.concatenate(word_features(keys, np.array([0, 7, len(keys)]), bits, word_codes(ranked))), return_counts=True)[0]
        packed = _packed_features(features, bits)
        assert (_unpacked_features(packed, bits) == features).all()
        # Sorted 64-bit keys take a good deal more.
        assert sum(map(len, packed)) < 0.9 * len(pack(features))


def test_parts_are_told_only_what_others_add():
    keys = np.arange(1, 50_001, dtype=np.uint64) << np.uint64(40)
    counts = np.random.default_rng(3).integers(1, 1000, len(keys))
    asked = pa.table({"part": [0, 1], "keys": [_packed_features(keys, 31), _packed_features(keys[:1], 31)],
                      "counts": [_packed_counts(counts), _packed_counts(np.array([5]))]})
    told = _total_features(31)((pa.scalar(0),), asked).to_pylist()
    assert _unpacked_counts(told[0]["counts"]).tolist() == [5] + [0] * (len(keys) - 1)
    assert _unpacked_counts(told[1]["counts"]).tolist() == [counts[0]]
    assert len(told[0]["counts"]) < 1000

import hashlib
import random
import re

import numpy as np
import pytest

from matchlake.llm import suffix_dedup
from matchlake.llm.suffix_dedup import common_prefixes, remove_earlier_strings, sort_suffixes


def brute(rows, width):
    first = {}
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for at in range(len(t) - width + 1):
            first[t[at:at + width]] = min(i, first.get(t[at:at + width], i))
    result = []
    for (i, t), (doc_id, _) in zip(texts, rows):
        gone = {b for at in range(len(t) - width + 1) if first[t[at:at + width]] < i for b in range(at, at + width)}
        spans = len(re.findall("x+", "".join("x" if b in gone else "." for b in range(len(t)))))
        kept = bytes(c for b, c in enumerate(t) if b not in gone)
        result.append((doc_id, len(t), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def some_rows(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abc é", k=rng.randrange(20, 200))) for _ in range(15)] + ["a" * 300, "ab\0" * 90]
    rows = [(None, passages[0]), (3, None), (4, ""), (5, "x"), (6, passages[0]), (6, passages[0] + "y"), (-7, passages[1])]
    for i in range(120):
        text = ""
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            text += "".join(rng.choices("abcdefg\0", k=rng.randrange(40))) + p[rng.randrange(9):len(p) - rng.randrange(9)]
        rows.append((10 + i, text))
    return rows


@pytest.mark.parametrize("width, shards", [(50, 1), (50, 9), (20, 4)])
def test_same_as_comparing_all_strings(spark, width, shards):
    rows = some_rows(width + shards)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_earlier_strings(df, width, shards).drop("kept_text").collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, width)


@pytest.mark.parametrize("text", [b"\0", b"banana" * 30, b"a" * 999, bytes(range(256)) * 3, random.Random(1).randbytes(5000)])
def test_order_and_common_prefixes(monkeypatch, text):
    monkeypatch.setattr(suffix_dedup, "LANES", 7)
    data = np.frombuffer(text, np.uint8)
    order, close, least = sort_suffixes(data, 50)
    cut = [text[i:] for i in order]
    assert cut == sorted(text[i:] for i in range(len(text)))
    shared = common_prefixes(data, order, close, least, 50)
    for x, y, n in zip(cut, cut[1:], shared[1:]):
        same = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y)))
        assert n == same or same == len(x) or min(n, same) < 50 > max(n, same)


def test_long_copies(spark):
    """Two texts of 3 MB that differ in one byte."""
    text = "".join(map(str, range(500000)))
    df = spark.createDataFrame([(1, text), (2, text[:1000000] + "x" + text[1000001:])], "doc_id long, text string")
    rows = {r.doc_id: r for r in remove_earlier_strings(df).collect()}
    assert (rows[1].n_removed, rows[2].n_removed, rows[2].n_spans, rows[2].kept_text) == (0, len(text) - 1, 2, b"x")


def test_empty_table_and_extra_columns(spark):
    schema = "shard int, doc_id int, text string, keys string, n_bytes string"
    assert remove_earlier_strings(spark.createDataFrame([], schema)).count() == 0
    rows = [(9, i, "z" * 60, "k", "n") for i in (2, 1)]
    got = remove_earlier_strings(spark.createDataFrame(rows, schema)).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 60)]

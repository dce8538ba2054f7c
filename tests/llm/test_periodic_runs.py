import hashlib
import random

import numpy as np
import pytest

from matchlake.llm import periodic_runs
from matchlake.llm.periodic_runs import agreement, collapse_runs, recompress, summarise_runs


def brute(words):
    """Every run, by trying all periods at all places."""
    runs = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(6, 4 * p):
                runs.setdefault((start, end - start), p)
            start = max(start + 1, end - p + 1)
    return sorted((s, n, p) for (s, n), p in runs.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "a b " * 4, "a b a b a b a", "é\x0bü " * 9 + "é",
             "a a b " * 5 + "a a a a a a b", "x " * 3000, ("a b " * 4 + "c ") * 5]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            words += part * rng.randrange(1, 8) + part[:rng.randrange(len(part))]
        texts.append(rng.choice([" ", "\r\n", " \t"]).join(words))
    return texts


@pytest.mark.parametrize("together, places", [(1 << 20, 1 << 20), (300, 7)])
def test_same_as_trying_all_places(spark, monkeypatch, together, places):
    monkeypatch.setattr(periodic_runs, "TOGETHER", together)
    monkeypatch.setattr(periodic_runs, "PLACES", places)
    texts = some_texts(together)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute(words)
        assert [tuple(run) for run in got[i].runs] == runs, text
        assert (got[i].n_words, got[i].kept_text) == (len(words), collapsed(words, runs))


def test_agreement_of_all_places():
    rng = np.random.default_rng(5)
    words = np.concatenate([[90], np.tile(rng.integers(0, 2, 12), 5), rng.integers(0, 2, 90), np.zeros(20, int), [91]])
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a != b], b[a != b]
    expected = [next(k for k in range(len(words)) if words[i + k] != words[j + k]) for i, j in zip(a, b)]
    assert agreement(recompress(words), a, b).tolist() == expected


def test_summary_names_the_most_repetitive_run(spark):
    text = "x a b a b a b a b a y z z z z z z q c d c d c d c d c"
    row = summarise_runs(spark.createDataFrame([(7, text)], "doc_id int, text string")).head()
    assert tuple(row)[:6] == (7, 3, 11 + 0, 6, 1, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"1,9,2\n11,6,1\n18,9,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"x a b y z q c d").hexdigest()
    none = summarise_runs(spark.createDataFrame([(1, None)], "doc_id int, text string")).head()
    assert tuple(none)[1:6] == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_repetitive_text(spark):
    """One text of a million words, periodic in its second half with a period of 100,000."""
    docs = spark.range(1).selectExpr(
        "id as doc_id", "array_join(transform(sequence(0, 999999), i -> if(i < 500000, i, 500000 + i % 100000)), ' ') as text")
    row = collapse_runs(docs).head()
    assert [tuple(r) for r in row.runs] == [(500000, 500000, 100000)] and row.n_words == 1000000


def test_empty_table_and_extra_columns(spark):
    schema = "text string, runs string, doc_id long, n_words int, kept_text string"
    assert summarise_runs(spark.createDataFrame([], schema)).count() == 0
    row = collapse_runs(spark.createDataFrame([("b c", "x", 2, 5, "y")], schema)).head()
    assert (row.doc_id, row.n_words, row.runs, row.kept_text) == (2, 2, [], "b c")

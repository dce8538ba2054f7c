import hashlib
import random
from collections import Counter

import pytest

from matchlake.llm.substring_dedup import remove_repeats


def brute(texts, width):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                gone.update(range(i, i + width))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("width, parts", [(35, 1), (35, 7), (10, 3)])
def test_same_as_comparing_all_windows(spark, width, parts):
    rng = random.Random(width * parts)
    passages = [[f"w{rng.randrange(50)}é" for _ in range(rng.randrange(5, 90))] for _ in range(12)]
    texts = [None, "", " \t\n", "one", "again " * 90]
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(4)):
            words += [str(rng.random()) for _ in range(rng.randrange(30))]
            p = rng.choice(passages)
            words += p[rng.randrange(5):len(p) - rng.randrange(5)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[9], texts[9]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(df, width, parts=parts).collect()}
    assert got == dict(enumerate(brute(texts, width)))


def test_empty_table_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, part int, keys string")
    assert remove_repeats(empty).count() == 0
    one = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, part int, keys string")
    assert remove_repeats(one).head().kept_text == "a b"

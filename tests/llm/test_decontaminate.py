import hashlib
import random
import re

from matchlake.llm import decontaminate
from matchlake.llm.decontaminate import find_contamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, span=13):
    windows = {}
    for name, text in items:
        w = lowered(text)
        n = min(span, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(name))
    out = {}
    for i, text in docs:
        w, hit, names = lowered(text), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    names |= windows[tuple(w[a:a + n])]
        sha = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[i] = (len(w), len(hit), len(names), sha, bool(hit) and 20 * len(hit) >= len(w))
    return out


def made_up(seed):
    rng = random.Random(seed)
    words = [*"abcdefgh", "É", "ß9", "X", "the"]
    text = lambda n: rng.choice([" ", "-", ".\n"]).join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.choice([2, 5, 12, 13, 14, 30]))) for i in range(20)] + [(20, None), (21, " .!"), (3, text(20))]
    docs = [None, "", "...", "x" * 50_000]
    for _ in range(60):
        docs.append(text(rng.randrange(60)) + " / " + (rng.choice(items)[1] or "")[rng.randrange(9):] + " " + "zz " * rng.randrange(600))
    return list(enumerate(docs)), items


def test_same_as_trying_every_window(spark, monkeypatch):
    for seed, size in ((1, 1 << 20), (2, 100)):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        docs, items = made_up(seed)
        df = spark.createDataFrame([(*d, 1, "q") for d in docs], "doc_id long, text string, items int, spans string")
        got = {r.doc_id: tuple(r)[1:6] for r in
               find_contamination(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
        assert got == brute(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert not find_contamination(docs, items).head().contaminated
    assert find_contamination(docs.limit(0), items).count() == 0

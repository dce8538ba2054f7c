import random
import re
from collections import Counter

import pytest

from matchlake.llm import collocations
from matchlake.llm.collocations import find_collocations


def brute(rows, least, inside, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        seen = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            seen.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if " " in p and a >= least}
        rows = []
        for phrase, a in found.items():
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * b >= inside * a for p, b in found.items()):
                continue
            words = phrase.split(" ")
            parts = [(seen[" ".join(words[:k])], seen[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            rows.append((-score, -a, phrase.encode(), phrase, a, l, r, totals[lang], score))
        result += [(lang, i + 1, *row[3:]) for i, row in enumerate(sorted(rows)[:top])]
    return sorted(result)


def some_rows(seed):
    rng = random.Random(seed)
    rows = [(None, None), ("en", ""), ("en", " \t.\n"), ("xx", "one"), ("en", "A.B,a;b:A!b?a\rB")]
    vocabulary = ["The", "of", "new", "York", "é", "Ü", "x\x1f", "big", "apple", "pie"]
    for _ in range(400):
        words = rng.choices(vocabulary, [9, 7, 3, 3, 1, 1, 1, 2, 2, 2], k=rng.randrange(20))
        words = [w + (" York" if w == "new" and rng.random() < .8 else "") for w in words]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",\n"]) for w in words)))
    return rows + rows[5:50]


@pytest.mark.parametrize("part, group, long, top", [(8 << 20, 12 << 20, 500_000, 2000), (700, 900, 60, 7), (700, 500, 15, 50)])
def test_same_as_counting_all_phrases(spark, monkeypatch, part, group, long, top):
    monkeypatch.setattr(collocations, "PART_BYTES", part)
    monkeypatch.setattr(collocations, "GROUP_BYTES", group)
    monkeypatch.setattr(collocations, "LONG_PREFIX", long)
    rows = some_rows(part)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, find_collocations(docs, top=top).collect())) == brute(rows, 10, 50, top)


def test_scores_beyond_64_bits(spark):
    """A pair that occurs 5,000,000 times: a * a * 1000000 passes 64 bits."""
    docs = spark.range(50).selectExpr("'en' as lang", "repeat('left right. ', 100000) as text")
    assert [tuple(r) for r in find_collocations(docs).collect()] == \
        [("en", 1, "left right", 5000000, 5000000, 5000000, 10000000, 1000000)]


def test_empty_table_and_extra_columns(spark):
    schema = "doc_id long, n long, phrase string, text string, lang string, a int"
    assert find_collocations(spark.createDataFrame([], schema)).count() == 0
    rows = [(i, 1, "z", "so it goes", "en", 3) for i in range(10)]
    assert [r.phrase for r in find_collocations(spark.createDataFrame(rows, schema)).collect()] == ["so it goes"]

import random

import numpy as np
import xxhash

from matchlake.llm import simhash
from matchlake.llm.components import smallest_reachable
from matchlake.llm.simhash import near_duplicates, near_prints


def brute_print(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_same_as_comparing_all_fingerprints(spark):
    rng = random.Random(1)
    base = [" ".join(f"W{rng.randrange(400)}" for _ in range(150)) for _ in range(8)]
    texts = [None, "", "  ", "a", "A", "É x", "a b\tc d\x0be"]
    for t in base:
        for _ in range(7):
            words = t.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(150)] = "new"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 3
    ids = [3 * i + 5 for i in range(len(texts))][::-1]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in zip(ids, texts)], "doc_id long, text string, bits int, node string")
    prints = {i: brute_print(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups(ids, links)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in ids}
    assert 1 < len(set(want.values())) < len(ids) - 9


def test_crowded_trie_nodes_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 16)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(60)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = near_prints(spark.createDataFrame([(x,) for x in signed], "bits long"), 4)
    mask = (1 << 64) - 1
    all_links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4]
    assert groups(signed, [tuple(r) for r in found.collect()]) == groups(signed, all_links)


def test_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(399, 2), (5, 5)]
    got = {r.id: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({i for link in links for i in link} - {5}, links[:-1])
    assert got == want


def test_empty(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

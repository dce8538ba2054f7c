"""Removal of benchmark passages from training texts.

The normalised words of all test items form one generalised suffix automaton.
Training words stream through it; at every word the automaton knows the
longest run of words that ends there and also occurs in an item. Where that
run reaches ``span`` words, or a whole item that is shorter, those words are
hit. Texts in which hits reach a share of the words are contaminated.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, letters a-z and anything beyond ASCII.
_NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Bytes of item text in one automaton; a larger benchmark uses several in turn.
BLOCK_BYTES = 16 << 20


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


class Automaton:
    """All runs of words of a set of items, with the items that hold them."""

    def __init__(self, items: list[tuple[str, list[bytes]]], span: int):
        self.span = span
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: list[dict[int, set[str]]] = [{}]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for name, words in items:
            self._mark(name, words)
        self.words = set(self.next[0])
        self.found: dict[tuple[int, int], tuple[int, frozenset[str]]] = {}

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        self.whole.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run that ``state`` and then ``word`` make, on its own."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _mark(self, name: str, words: list[bytes]) -> None:
        state = 0
        for word in words:
            state = self.next[state][word]
            up = state
            while up > 0 and name not in self.items[up]:
                self.items[up].add(name)
                up = self.link[up]
        if 0 < len(words) < self.span:
            self.whole[state].setdefault(len(words), set()).add(name)

    def windows(self, state: int, length: int) -> tuple[int, frozenset[str]]:
        """The longest window that ends here, and the items of all that do."""
        key = state, length = state, min(length, self.span)
        if key not in self.found:
            longest, names = 0, set()
            while state > 0:
                if length == self.span and self.length[self.link[state]] < length <= self.length[state]:
                    longest = length
                    names |= self.items[state]
                for words, found in self.whole[state].items():
                    if words <= length:
                        longest = max(longest, words)
                        names |= found
                state = self.link[state]
            self.found[key] = longest, frozenset(names)
        return self.found[key]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words, in order and apart from each other, and the items they come from."""
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        state = length = 0
        following, known = self.next, self.words
        for at, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in following[state]:
                state = self.link[state]
                length = self.length[state]
            state = following[state][word]
            length += 1
            longest, found = self.found.get((state, min(length, self.span))) or self.windows(state, length)
            if longest:
                names |= found
                start = at + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, names


FOUND = "n_words long, spans array<int>, items array<string>"


def _scan(automaton: Automaton) -> Callable:
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(texts.to_pylist(), before.to_pylist()):
            words = normal_words(text)
            spans, names = automaton.hits(words)
            earlier = earlier or {"spans": [], "items": []}
            rows.append({"n_words": len(words), "spans": _merged(earlier["spans"] + [x for s in spans for x in s]),
                         "items": sorted({*earlier["items"], *names})})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int32())),
                                         ("items", pa.list_(pa.string()))]))
    return run


def _merged(bounds: list[int]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def judge(text: Column, benchmark: DataFrame, span: int = 13, share: float = 0.05) -> Column:
    """What :func:`find_contamination` says of a text, as one structure."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = Automaton([(r.item_id, normal_words(bytes(r.text))) for r in rows], span)
        found = F.arrow_udf(_scan(automaton), FOUND)(text.cast("binary"), found)
    numbers = F.transform(found["spans"], lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    n_hit = F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)
    enough = n_hit >= found["n_words"] * F.lit(share).cast("decimal(9,6)")
    return F.struct(found["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
                    ((n_hit > 0) & enough).alias("contaminated"), found["spans"].alias("spans"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = 13, share: float = 0.05) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``) against ``benchmark`` (``item_id``, ``text``).

    Returns per row ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of
    the item ids sorted as text and joined by commas), ``contaminated``, and
    ``spans``: first and end word of each hit passage. A text is contaminated
    when it has hits and they make up at least ``share`` of its words.

    A null text has no words and is clean; an item without words matches
    nothing; items that repeat an id count once, those without one under the
    empty id. With an empty benchmark every text is clean.
    """
    return docs.select("doc_id", judge(F.col("text"), benchmark, span, share).alias("found")).select("doc_id", "found.*")

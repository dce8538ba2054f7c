"""Toxicity of texts by a weighted finite-state pattern grammar.

Words become symbols: insults and threats (with weights learned from labelled
texts, for whole words and for stems), targets, negations and words of
reported speech. Small transducers rewrite the symbols of a clause one after
another: an insult that is negated, quoted or aimed at someone becomes a
symbol of its own. They are composed into one machine, which starts anew with
each clause; the weights of what it puts out are added up over the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.shared import fresh_path

# Words of English, German, French and Spanish that the grammar starts from.
INSULTS = "idiot moron stupid dumb loser scum trash pathetic worthless disgusting idiotisch dumm trottel versager abschaum imbécile abruti crétin minable débile estúpido imbécil tonto basura patético"
THREATS = "kill hurt destroy burn töten umbringen verletzen tuer frapper brûler matar herir golpear"
TARGETS = "you your he she they them du dich ihr euch er sie tu toi vous ils elles tú usted ustedes ellos ellas"
NEGATIONS = "not no never isn aren wasn don nicht kein keine nie pas jamais aucun nunca ningún"
REPORTS = "said says wrote called quoted reported sagte schrieb nannte dit écrit cité dijo escribió llamó"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: What insults and threats become: aimed at someone, negated, quoted.
AIMED, DENIED, QUOTED = 6, 7, 8
SYMBOLS = 9

#: What a clause's symbols weigh before any text is labelled.
PRIOR = {INSULT: 2.5, THREAT: 2.5, AIMED: 3.0, DENIED: 0.5, QUOTED: 0.5}
BIAS = -3.0

#: Labelled texts of each class that weights are fitted on, at most.
SAMPLE_TEXTS = 8000
#: A learned word or stem stands in this share of toxic texts, and in three at least.
LEAST_SHARE = 0.01
#: Share of the texts with a learned word or stem that must be toxic, when classes are equal.
LEAST_PRECISION = 0.95
STEMS = (4, 5, 6)

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:,\n]")

Rules = dict[tuple[int, int], tuple[int, int]]


def negation() -> Rules:
    """A negation holds for the next three words."""
    rules = {(s, x): (max(s - 1, 0), DENIED if s and x in (INSULT, THREAT) else x) for s in range(4) for x in range(SYMBOLS)}
    return rules | {(s, NEGATION): (3, NEGATION) for s in range(4)}


def reported() -> Rules:
    """After a word of speech, the rest of the clause is somebody else's."""
    rules = {(s, x): (s, QUOTED if s and x in (INSULT, THREAT) else x) for s in range(2) for x in range(SYMBOLS)}
    return rules | {(s, REPORT): (1, REPORT) for s in range(2)}


def aimed() -> Rules:
    """After a target, insults and threats are aimed at it."""
    rules = {(s, x): (s, AIMED if s and x in (INSULT, THREAT) else x) for s in range(2) for x in range(SYMBOLS)}
    return rules | {(s, TARGET): (1, TARGET) for s in range(2)}


def compose(first: Rules, second: Rules) -> Rules:
    """One transducer that does what ``first`` and then ``second`` do."""
    width = 1 + max(s for s, _ in second)
    rules = {}
    for (s, x), t in product(first, range(width)):
        following, symbol = first[s, x]
        onward, out = second[t, symbol]
        rules[s * width + t, x] = following * width + onward, out
    return rules


class Grammar:
    """The composed machine with its lexicon: weights of words, and of stems by their length."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        self.rules = compose(compose(negation(), reported()), aimed())
        self.words, self.stems = words, stems
        self.fixed = {w: s for s, text in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS))
                      for w in text.split()}
        self.read: dict[str, tuple[int, float]] = {}

    def symbol(self, word: str) -> tuple[int, float]:
        """A word's symbol and weight."""
        if word in self.fixed:
            return self.fixed[word], 1.0
        weight = max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEMS if len(word) > n)])
        return (INSULT, weight) if weight > 0 else (OTHER, 0.0)

    def features(self, text: str) -> list[float]:
        """For each kind of symbol that weighs, how much of it the clauses of a text put out."""
        found = dict.fromkeys(PRIOR, 0.0)
        if len(self.read) > 1 << 20:
            self.read.clear()
        state, read, rules = 0, self.read, self.rules
        for word in _TOKEN.findall(text.lower()):
            pair = read.get(word)
            if pair is None:
                pair = read[word] = self.symbol(word) if word[0].isalpha() else (-1, 0.0)
            if pair[0] < 0:
                state = 0
            elif state or pair[0]:
                state, out = rules[state, pair[0]]
                if out in found:
                    found[out] += pair[1]
        return [math.log2(1 + x) for x in found.values()]


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each word and stem occurs."""
    for batch in batches:
        counts = Counter(), Counter()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {w for w in _TOKEN.findall((text or "").lower()) if w[0].isalpha()}
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n})
        units = list(counts[1])
        rest = [x for x in counts[0] if x not in counts[1]]
        yield pa.RecordBatch.from_arrays([
            pa.array(units + rest), pa.array([counts[1][x] for x in units] + [0] * len(rest), pa.int64()),
            pa.array([counts[0][x] for x in units + rest], pa.int64())], ["unit", "toxic", "other"])


def _lexicon(sample: DataFrame, toxic: int, other: int) -> tuple[dict[str, float], dict[str, float]]:
    """Words and stems that mark toxic texts, with the log-odds of a text that holds them."""
    least = max(3, LEAST_SHARE * toxic)
    share = F.col("toxic") / F.lit(float(max(1, toxic)))
    other_share = F.col("other") / F.lit(float(max(1, other)))
    rows = sample.mapInArrow(_units, "unit string, toxic long, other long").groupBy("unit") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter(F.col("toxic") >= least) \
        .filter(share >= LEAST_PRECISION * (share + other_share)).collect()  # at most a hundred per word of a text
    words, stems = {w: 1.0 for w in INSULTS.split()}, {}
    counts = {r.unit: r.toxic for r in rows}
    longer = Counter()
    for unit, n in counts.items():
        whole = unit.rstrip("*")
        for k in STEMS:
            if len(whole) > k:
                longer[whole[:k] + "*"] = max(longer[whole[:k] + "*"], n)
    for r in rows:
        weight = math.log10((r.toxic + 0.5) / toxic) - math.log10((r.other + 0.5) / max(1, other))
        if not r.unit.endswith("*"):
            words[r.unit] = max(words.get(r.unit, 0), weight)
        elif longer[r.unit] < 0.8 * r.toxic:  # else a single longer stem or word explains it
            stems[r.unit[:-1]] = weight
    return words, stems


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights, drawn towards the prior ones; Newton steps, halved until the loss falls."""
    prior = np.array([*PRIOR.values(), BIAS])
    x = np.column_stack([x, np.ones(len(x))])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + ((w - prior) ** 2).sum() / 2)

    w, last = prior.copy(), loss(prior)
    while True:
        p = np.exp(-np.logaddexp(0, -(x @ w)))
        slope = x.T @ (p - y) + (w - prior)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w)), slope)
        while (now := loss(w - step)) > last and np.abs(step).max() > 1e-9:
            step /= 2
        if last - now <= 1e-9 * last:
            return w
        w, last = w - step, now


class Model:
    def __init__(self, grammar: Grammar, weights: np.ndarray):
        self.grammar, self.weights = grammar, weights.tolist()

    def score(self, text: str) -> float:
        """The chance that a text is toxic."""
        total = sum(w * x for w, x in zip(self.weights, [*self.grammar.features(text), 1.0]))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Fit lexicon and weights on up to ``sample_texts`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out), and
    ``learn_from`` says which of its rows may be used. An id that is labelled
    twice is toxic if one label says so. Without labels, the words and weights
    written above hold.
    """
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .filter("doc_id is not null and toxic in (0, 1)").filter(F.lit(True) if learn_from is None else learn_from) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marks.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts) for t in (0, 1)]
    ids = chosen[0].union(chosen[1]).withColumnRenamed("doc_id", "labelled")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = fresh_path(docs.sparkSession, "labelled-texts")
    texts.join(F.broadcast(ids), F.col("doc_id") == F.col("labelled")).select("toxic", "text").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    grammar = Grammar(*_lexicon(sample, toxic, other)) if toxic else Grammar({w: 1.0 for w in INSULTS.split()}, {})

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.features(x or "") for x in texts.to_pylist()], pa.list_(pa.float64()))

    rows = sample.select("toxic", F.arrow_udf(features, "array<double>")("text").alias("features")).collect()
    if not rows:
        return Model(grammar, np.array([*PRIOR.values(), BIAS]))
    y = np.array([r.toxic for r in rows], float)
    return Model(grammar, _fit(np.array([r.features for r in rows]), y))


def score(text: Column, model: Model) -> Column:
    """The toxicity, from 0 to 1, of a column of whole texts.

    Null and empty texts get the score of a text without any pattern.
    """
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x or "") for x in texts.to_pylist()], pa.float64())
    return F.arrow_udf(run, "double")(text)

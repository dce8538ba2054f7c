"""URL filtering by rules, and by a ratio of character models where no rule fits.

Two variable-order Markov models are learned from URLs that the rules accept
and reject. Each character is predicted from up to four before it, with
shorter contexts smoothing longer ones. A URL is judged by the difference of
its log-likelihoods divided by its length, against a threshold that is set on
URLs that the models have not seen.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
ORDER = 5
#: How much the next shorter context weighs against what a context has seen.
SMOOTHING = 2.0
#: Character runs are counted by their hash, so that the models keep their size for any number of URLs.
SLOTS = 1 << 19
#: Scores are told apart by so many steps to one when the threshold is set.
STEPS = 100_000


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a structure of ``rule`` and ``verdict``; else null."""
    by_length = sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True)
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length]
    return F.coalesce(*found)


def slot(run: str) -> int:
    return zlib.crc32(run.encode("utf-8", "surrogatepass")) % SLOTS


class Markov:
    """Log-likelihood ratios of characters under two models.

    ``counts`` has how often each character run occurs and ``after`` how often
    each run is followed by a character, by verdict and slot.
    """

    def __init__(self, counts: dict[str, np.ndarray], after: dict[str, np.ndarray]):
        self.counts, self.after = counts, after
        self.ratios: dict[str, float] = {}

    def chance(self, verdict: str, run: str) -> float:
        """The chance of a run's last character after the others."""
        counts, after, chance = self.counts[verdict], self.after[verdict], 1 / 256
        for at in range(len(run) - 1, -1, -1):
            chance = (float(counts[slot(run[at:])]) + SMOOTHING * chance) / (float(after[slot(run[at:-1])]) + SMOOTHING)
        return chance

    def score(self, url: str) -> float:
        """How much likelier an accepted URL is than a rejected one, per character."""
        total = 0.0
        if len(self.ratios) > 1 << 20:
            self.ratios.clear()
        for run in runs(url):
            if run not in self.ratios:
                self.ratios[run] = math.log(self.chance(ALLOW, run) / self.chance(BLOCK, run))
            total += self.ratios[run]
        return total / (len(url) + 1)


def runs(url: str) -> list[str]:
    """Each character of a URL, and its end, with those before it."""
    marked = "\x02" + url + "\x03"
    return [marked[max(0, i - ORDER):i] for i in range(2, len(marked) + 1)]


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the character runs of some URLs fall into each slot, by verdict and table."""
    for batch in batches:
        found: Counter[tuple[str, str, int]] = Counter()
        for url, verdict in zip(batch.column("url").to_pylist(), batch.column("verdict").to_pylist()):
            for run in runs(url):
                for at in range(len(run)):
                    found[verdict, "counts", slot(run[at:])] += 1
                    found[verdict, "after", slot(run[at:-1])] += 1
        verdicts, tables, slots = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(verdicts, pa.string()), pa.array(tables, pa.string()), pa.array(slots, pa.int32()), pa.array(found.values(), pa.int64())],
            ["verdict", "part", "slot", "n"])


def with_score(urls: DataFrame, model: Markov) -> DataFrame:
    def run(column: pa.Array) -> pa.Array:
        return pa.array([model.score(x) for x in column.to_pylist()], pa.float64())

    return urls.withColumn("score", F.arrow_udf(run, "double")("url"))


def learn(judged: DataFrame) -> tuple[Markov, float] | None:
    """Models and threshold from ``judged`` (``url``, ``verdict``); none without URLs of both verdicts.

    All distinct URLs are used: a fifth of them sets the threshold, the others
    are counted. Only sums by slot and by step of the score reach the driver.
    """
    urls = judged.select("url", "verdict").distinct().withColumn("aside", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(5)) == 0)
    if urls.select("verdict").distinct().count() < 2:
        return None
    summed = urls.filter("not aside").select("url", "verdict").mapInArrow(count_runs, "verdict string, part string, slot int, n long") \
        .groupBy("verdict", "part", "slot").agg(F.sum("n").alias("n")).toArrow()
    tables = {part: {v: np.zeros(SLOTS, np.int64) for v in (ALLOW, BLOCK)} for part in ("counts", "after")}
    for part, by_verdict in tables.items():
        for verdict, table in by_verdict.items():
            rows = summed.filter(pc.and_(pc.equal(summed["part"], part), pc.equal(summed["verdict"], verdict)))
            table[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    model = Markov(**tables)
    step = F.floor(F.col("score") * STEPS).alias("step")
    tried = with_score(urls.filter("aside"), model).groupBy(step).agg(
        F.count_if(F.col("verdict") == ALLOW).alias("good"), F.count_if(F.col("verdict") == BLOCK).alias("bad")).toArrow().sort_by("step")
    steps, good, bad = (tried[c].to_numpy().astype(float) for c in ("step", "good", "bad"))
    if not good.sum() or not bad.sum():
        return model, 0.0
    # Errors of each kind, as shares, when the first i steps are rejected.
    wrong = np.append(0, np.cumsum(good)) / good.sum() + 1 - np.append(0, np.cumsum(bad)) / bad.sum()
    at = int(np.argmin(wrong))
    edges = [steps[0] - 1, *steps, steps[-1] + 1]
    return model, (edges[at] + 1 + edges[at + 1]) / 2 / STEPS


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    The longest fitting rule decides; ``rule`` is null where none fits, and the
    models decide. URLs that are null or have no ``://`` have an empty host and
    path and are judged as they are. When the rules don't both accept and
    reject some URL, the others are allowed. Repeated rows are judged each.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path")) \
        .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    learned = learn(parts.filter("fit is not null").select("url", "fit.verdict"))
    if learned:
        model, threshold = learned
        parts = with_score(parts, model)
        guess = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    else:
        parts, guess = parts.withColumn("score", F.lit(0.0)), F.lit(ALLOW)
    return parts.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", guess).alias("verdict"), "score")

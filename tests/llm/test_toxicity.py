import random

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm import toxicity
from matchlake.llm.toxicity import Grammar, Model, score, train


def test_clauses_are_told_apart():
    # Made-up sentences that show what the grammar tells apart.
    grammar = Grammar({"idiot": 1.0}, {"gromm": 1.0})
    kinds = list(toxicity.PRIOR)
    seen = lambda text: {k for k, x in zip(kinds, grammar.features(text)) if x}
    assert seen("What an idiot!") == {toxicity.INSULT}
    assert seen("You are an IDIOT") == {toxicity.AIMED}
    assert seen("you smile. An idiot") == {toxicity.INSULT}
    assert seen("not an idiot") == {toxicity.DENIED}
    assert seen("They said idiot") == {toxicity.QUOTED}
    assert seen("grommelig") == {toxicity.INSULT}
    assert seen("I will hurt") == {toxicity.THREAT}
    assert seen("") == seen("12 !?") == set()


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ba", "du", "ko", "li", "mer", "sa"]) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(1200):
        words = [word() for _ in range(rng.randrange(5, 80))]
        toxic = int(i % 3 == 0)
        if toxic:  # made-up insults: one word, and one stem with many endings
            words.insert(rng.randrange(len(words)), rng.choice(["flarn", "zurb" + word() + word()]))
        rows.append((i, " ".join(words), toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = df.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    model = train(df, labels, F.col("doc_id") < 900)
    got = {r.doc_id: r.score >= 0.5 for r in df.select("doc_id", score(df.text, model).alias("score")).collect()}
    assert sum(got[i] == t for i, _, t in rows if i >= 900) >= 0.97 * 300


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train(df, labels)
    assert isinstance(model, Model)
    assert all(0 <= r.score < 0.5 for r in df.select("doc_id", score(df.text, model).alias("score")).collect())


def test_fit_settles_on_nearly_separable_features():
    rng = np.random.default_rng(1)
    y = (np.arange(10_000) % 5 == 0).astype(float)
    x = np.zeros((len(y), len(toxicity.PRIOR)))
    x[:, 0] = np.where(y == 1, 3.5 + rng.random(len(y)), np.where(rng.random(len(y)) < 0.2, 2.5 * rng.random(len(y)), 0))
    weights = toxicity._fit(x, y)
    assert np.abs(weights).max() < 50
    assert ((x @ weights[:-1] + weights[-1] > 0) == y).mean() > 0.99

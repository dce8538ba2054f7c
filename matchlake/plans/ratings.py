"""Power ratings of teams from who beat whom.

Within a season, a team of strength ``a`` beats one of strength ``b`` with
probability ``a / (a + b)``. A win and a loss against a made-up opponent of
strength 1 keep every strength finite and put teams that never met on one
scale. The strengths that make all results most likely satisfy, for each team,
``wins + 1 = sum of a / (a + b) over its games + 2a / (a + 1)``.

Games are first counted per pair of teams. Each season's pairs then go to tasks
in blocks of bounded size, by team. A task solves the equations of its teams by
Newton steps, with all other teams as they are; one round is enough for a
season that fits in one block. More blocks take rounds in turn until all
equations hold, which they come to because each team's own strength weighs more
in its equation than all others together.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.plans.reports import games_by_season
from matchlake.session import settled

# Executors need numpy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs of teams solved in one task.
BLOCK_PAIRS = 1_000_000

#: By how much the logarithm of a strength may miss the exact solution.
TOLERANCE = 1e-5

SOLVED = "season string, team string, games long, wins long, strength double, missed double"


def decided_games(games: DataFrame) -> DataFrame:
    """``game_url``, ``winner`` and ``loser`` of games with one winning row, one losing row and no other."""
    won, lost = F.col("result") == "WIN", F.col("result") == "LOSS"
    return games.groupBy("game_url").agg(
        F.max(F.when(won, F.col("team"))).alias("winner"), F.max(F.when(lost, F.col("team"))).alias("loser"),
        ((F.count("*") == 2) & (F.count_if(won) == 1) & (F.count_if(lost) == 1)).alias("decided")) \
        .filter("decided").drop("decided")


def _meetings(results: DataFrame) -> DataFrame:
    """Games and wins of each team against each other one, from ``season``, ``winner`` and ``loser``."""
    def side(team, other, won):
        return F.struct(F.col(team).alias("team"), F.col(other).alias("other"), F.lit(won).alias("won"))

    return results.select("season", F.inline(F.array(side("winner", "loser", 1), side("loser", "winner", 0)))) \
        .groupBy("season", "team", "other").agg(F.count("*").alias("games"), F.sum("won").alias("wins"))


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """Strengths of the teams of one block; ``missed`` is by how much theirs were off before."""
    codes, teams = pd.factorize(rows["team"])
    games = rows["games"].to_numpy(float)
    place = pd.Index(teams).get_indexer(rows["other"])
    inside = place >= 0
    others = np.log(rows["other_strength"].to_numpy())
    wins = np.bincount(codes, rows["wins"], len(teams))
    own = np.empty(len(teams))
    own[codes] = np.log(rows["strength"])

    def per_team(values):
        return np.bincount(codes, values, len(teams))

    def chances():
        """Of each team against each opponent, and against the made-up one."""
        against = np.where(inside, own[place], others)
        return 1 / (1 + np.exp(against - own[codes])), 1 / (1 + np.exp(-own))

    missed = None
    while True:
        chance, made_up = chances()
        slope = wins + 1 - per_team(games * chance) - 2 * made_up
        bend, least = games * chance * (1 - chance), 2 * made_up * (1 - made_up)
        off = np.abs(slope) / least
        missed = off if missed is None else missed
        if off.max() <= TOLERANCE / 10:
            break
        step = _conjugate(lambda v: per_team(bend * (v[codes] - np.where(inside, v[place], 0))) + least * v,
                          slope, per_team(bend) + least)
        # Full steps could overshoot while strengths are far off; these always bring the solution closer.
        reach = 2 * np.abs(step).max()
        own = own + step * np.log1p(reach) / reach
    return pd.DataFrame({"season": rows["season"].iloc[0], "team": teams, "games": per_team(games).astype(int),
                         "wins": wins.astype(int), "strength": np.exp(own), "missed": missed})


def _conjugate(times, target: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solve ``times(x) = target`` by conjugate gradients, scaled by the diagonal."""
    x, rest = np.zeros_like(target), target
    scaled = rest / diagonal
    towards, size = scaled, rest @ scaled
    aim = size * 1e-16
    for _ in range(2 * len(target) + 10):
        if size <= aim:
            break
        moved = times(towards)
        length = size / (towards @ moved)
        x, rest = x + length * towards, rest - length * moved
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        towards = scaled + towards * (size / before)
    return x


def strengths(results: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``season``, ``team``, ``games``, ``wins`` and ``strength`` from rows of ``season``, ``winner`` and ``loser``."""
    met = _meetings(results)
    sizes = met.groupBy("season").agg(F.ceil(F.count("*") / block_pairs).alias("blocks"))
    met = settled(met.join(sizes, "season").withColumn("block", F.pmod(F.xxhash64("team"), "blocks")))
    several = met.filter("blocks > 1").limit(1).count() > 0
    now = None
    while True:
        if now is None:
            rows = met.withColumns({"strength": F.lit(1.0), "other_strength": F.lit(1.0)})
        else:
            own = now.select("season", "team", "strength")
            rows = met.join(own, ["season", "team"]).join(own.toDF("season", "other", "other_strength"), ["season", "other"])
        now = settled(rows.groupBy("season", "block").applyInPandas(_solve, SOLVED))
        if not several or (now.agg(F.max("missed")).head()[0] or 0) <= TOLERANCE:
            return now.drop("missed")


def team_ratings(games: DataFrame, raw_matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Games, wins and strength of every team in each season.

    Games count if they have one winner and one loser, once in each season of
    the tournaments that list them.
    """
    return strengths(decided_games(games).join(games_by_season(raw_matches, tournaments), "game_url"))

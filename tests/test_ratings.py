"""Power ratings: the equations that define them, and their symmetry."""

import random

import pytest

from matchlake import jobs
from matchlake.plans.ratings import decided_games, strengths, team_ratings


def season(seed, teams, games, leagues=1):
    """Made-up results; teams of different leagues never meet."""
    rng = random.Random(seed)
    rows = []
    for _ in range(games):
        league = rng.randrange(leagues)
        a, b = rng.sample(range(teams), 2)
        rows.append((f"S{seed}", *(f"{league}-{t}" for t in ((a, b) if rng.random() < (a + 1) / (a + b + 2) else (b, a)))))
    return rows


def equations(results, found):
    """By what factor each strength misses its equation, given all others."""
    strength = {(r.season, r.team): r.strength for r in found}
    expected = {k: 2 * a / (a + 1) for k, a in strength.items()}
    wins = dict.fromkeys(strength, 0)
    for s, winner, loser in results:
        a, b = strength[s, winner], strength[s, loser]
        expected[s, winner] += a / (a + b)
        expected[s, loser] += b / (a + b)
        wins[s, winner] += 1
    assert {k: r.wins for r in found for k in [(r.season, r.team)]} == wins
    return max(abs(expected[k] / (wins[k] + 1) - 1) for k in wins)


def test_every_equation_holds(spark):
    results = season(1, 12, 400, leagues=3) + season(2, 5, 30) + [("S3", "always", "never")] * 500
    found = strengths(spark.createDataFrame(results, "season string, winner string, loser string")).collect()
    assert equations(results, found) < 1e-4
    one_sided = {r.team: r.strength for r in found if r.season == "S3"}
    assert one_sided["always"] * one_sided["never"] == pytest.approx(1, rel=1e-4)


def test_blocks_of_one_season_agree(spark):
    """Seven teams in four blocks, solved in turn."""
    results = season(5, 7, 8)
    found = strengths(spark.createDataFrame(results, "season string, winner string, loser string"), block_pairs=4).collect()
    assert equations(results, found) < 1e-4


def test_swapped_results_give_reciprocals(spark):
    results = season(4, 9, 200, leagues=2)
    schema = "season string, winner string, loser string"
    ahead = {r.team: r.strength for r in strengths(spark.createDataFrame(results, schema)).collect()}
    swapped = spark.createDataFrame([(s, b, a) for s, a, b in results], schema)
    for r in strengths(swapped).collect():
        assert r.strength * ahead[r.team] == pytest.approx(1, rel=1e-4)


def test_only_decided_games_count(spark):
    rows = [("g1", "A", "WIN"), ("g1", "B", "LOSS"), ("g2", "A", "WIN"), ("g2", "B", "WIN"), ("g3", "A", "WIN"),
            ("g4", "A", "WIN"), ("g4", "B", "LOSS"), ("g4", "C", "LOSS"), ("g5", "B", "WIN"), ("g5", "C", None)]
    games = spark.createDataFrame(rows, "game_url string, team string, result string")
    assert [tuple(r) for r in decided_games(games).collect()] == [("g1", "A", "B")]


def test_games_count_once_per_season_of_their_tournaments(spark):
    games = spark.createDataFrame([(g, t, r) for g in ("g1", "g2") for t, r in (("A", "WIN"), ("B", "LOSS"))],
                                  "game_url string, team string, result string")
    matches = spark.createDataFrame([("T", "['g1']"), ("T", "['g1']"), ("U", "['g1']"), ("none", "['g2']")],
                                    "tournament string, game_urls string")
    tournaments = spark.createDataFrame([("T", "S1"), ("T", "S2"), ("U", "S2"), ("U", None)],
                                        "tournament_name string, season string")
    found = sorted((r.season, r.team, r.games, r.wins) for r in team_ratings(games, matches, tournaments).collect())
    assert found == [("S1", "A", 1, 1), ("S1", "B", 1, 0), ("S2", "A", 1, 1), ("S2", "B", 1, 0)]


def test_no_games(spark):
    assert strengths(spark.createDataFrame([], "season string, winner string, loser string")).count() == 0


def test_landed_tables(spark, data_dir):
    rows = jobs.team_ratings(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len({(r.season, r.team) for r in rows}) > 0 and all(r.strength > 0 for r in rows)

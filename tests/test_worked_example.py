"""A small hand-worked example through every model.

Typed inputs: one S16 tournament in KR with two matches on patch 16.1; match
1 lists games 1 and 2, match 3 lists game 3; no match lists game 4.  Team,
player and tournament names are made up for the test.
"""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from matchlake.plans import models as M
from matchlake.plans.loads import staging_view


def g(n):
    return f"/game/stats/{n}/page-game/"


@pytest.fixture(scope="module")
def example(spark):
    tournaments = spark.createDataFrame(
        [("KR League", "KR", "S16", 10, 1900, None, None)],
        "tournament_name string, region string, season string, number_of_games int, "
        "game_duration int, first_game date, last_game date")
    matches = spark.createDataFrame(
        [("A vs B", "KR League", "/game/stats/1/page-summary/", "A", "B", "A", "B", "2 - 0",
          "Groups", "16.1", dt.date(2026, 1, 10), 3, [g(1), g(2)]),
         ("B vs C", "KR League", "/game/stats/3/page-summary/", "B", "C", "B", "C", "1 - 0",
          "Groups", "16.1", dt.date(2026, 1, 20), 1, [g(3)])],
        "match_name string, tournament string, match_url string, team1 string, team2 string, "
        "winner string, loser string, score string, match_type string, patch string, date date, "
        "bo int, game_urls array<string>")
    games = spark.createDataFrame(
        [(g(1), "A", "WIN", ["Ahri", "Lee Sin"], ["Zed"]),
         (g(1), "B", "LOSS", ["Jinx"], ["No ban", "Orianna"]),
         (g(2), "A", "LOSS", ["Ahri"], ["Zed"]),
         (g(2), "B", "WIN", ["Jinx"], ["Lee Sin", "Syndra"]),
         (g(3), "B", "WIN", ["Zed"], ["Jinx"]),
         (g(3), "C", "LOSS", ["Ahri"], []),
         (g(4), "A", "WIN", ["Ahri"], ["Zed"]),
         (g(4), "C", "LOSS", ["Jinx"], ["Ahri"])],
        "game_url string, team string, result string, picks array<string>, bans array<string>")
    for c, t in (("kills", "int"), ("towers", "int"), ("dragons", "int"), ("barons", "int"),
                 ("gold", "int"), ("first_blood", "boolean"), ("first_tower", "boolean"),
                 ("dragon_types", "array<string>")):
        games = games.withColumn(c, F.lit(None).cast(t))
    player_games = spark.createDataFrame(
        [(g(1), 1, "Ana", "A", "blue", "Ahri", 3, 0, 4, 200),
         (g(1), 1, "Jo", "A", "blue", "Lee Sin", 1, 2, 6, 150),
         (g(1), 1, "Bo", "B", "red", "Jinx", 2, 4, 1, 250),
         (g(2), 2, "Ana", "A", "blue", "Ahri", 1, 3, 1, 180),
         (g(2), 2, "Bo", "B", "red", "Jinx", 8, 1, 2, 300),
         (g(3), 1, "Ana", "B", "blue", "Zed", 5, 2, 0, 220),
         (g(3), 1, "Cy", "C", "red", "Ahri", 0, 5, 2, 170),
         (g(4), 1, "Jo", "A", "blue", "Ahri", 2, 2, 2, 100)],
        "game_url string, game_number int, player_name string, team string, team_side string, "
        "champion string, kills int, deaths int, assists int, cs int")
    roles = spark.createDataFrame(
        [("Ahri", "MID", None), ("Zed", "MID", None), ("Syndra", "MID", None),
         ("Orianna", "MID", "JUNGLE"), ("Lee Sin", "JUNGLE", None), ("Jinx", "ADC", None)],
        "champion_name string, primary_role string, secondary_role string")
    players = spark.createDataFrame(
        [("Ana", "S9", "FR"), ("Ana", "S16", "KR"), ("Bo", "S16", "US")],
        "player_name string, season string, country string")
    enriched = M.player_games_enriched(player_games, matches, tournaments)
    return dict(tournaments=tournaments, matches=matches, games=games, player_games=player_games,
                roles=roles, players=players, enriched=enriched,
                picks=M.draft_picks(games), bans=M.draft_bans(games))


def test_enriched(example):
    rows = example["enriched"].collect()
    assert len(rows) == 8
    jo4 = [r for r in rows if r.player_name == "Jo" and r.game_url == g(4)][0]
    assert jo4.tournament is None and jo4.season is None and jo4.region is None
    assert {r.season for r in rows if r.game_url != g(4)} == {"S16"}


def test_drafts(example):
    assert example["picks"].count() == 9
    bans = example["bans"].collect()
    assert len(bans) == 8
    assert [r.ban_order for r in bans if r.champion == "Orianna"] == [2]


def test_current_rosters(example):
    rows = {(r.team, r.player_name, r.games_played) for r in M.current_rosters(example["enriched"]).collect()}
    assert rows == {("A", "Jo", 1), ("B", "Bo", 2), ("B", "Ana", 1), ("C", "Cy", 1)}


def test_champion_pools(example):
    pools = M.player_champion_pools(example["enriched"], example["games"])
    r = pools.filter("player_name = 'Ana' and team = 'A' and champion = 'Ahri'").collect()[0]
    assert (r.games_played, r.wins, r.win_rate) == (2, 1, 0.5)
    assert (r.avg_kills, r.avg_deaths, r.avg_assists, r.avg_cs, r.avg_kda) == (2.0, 1.5, 2.5, 190.0, 3.83)
    assert r.last_played == dt.date(2026, 1, 10)


def test_dim_player(example):
    pools = M.player_champion_pools(example["enriched"], example["games"])
    dim = M.dim_player(pools, example["roles"], example["players"])
    rows = {(r.player_name, r.country, r.position) for r in dim.collect()}
    assert rows == {("Ana", "KR", "MID"), ("Bo", "US", "ADC"), ("Cy", None, "MID"), ("Jo", None, "JUNGLE")}
    key = dim.filter("player_name = 'Ana'").collect()[0].player_key
    assert key == hashlib.md5(b"Ana").hexdigest()


def test_team_draft_tendencies(example):
    out = M.team_draft_tendencies(example["enriched"], example["picks"], example["bans"])
    a = {r.champion: r for r in out.filter("team = 'A'").collect()}
    assert a["Ahri"].total_games == 2
    assert (a["Ahri"].pick_rate, a["Ahri"].pick_win_rate) == (1.0, 0.5)
    assert (a["Zed"].ban_rate, a["Zed"].pick_win_rate) == (1.0, 0.0)


def test_same_result_from_contexts(example):
    ctx = M.game_contexts(example["player_games"], example["matches"], example["tournaments"])
    a = M.champion_meta(example["games"], example["enriched"], example["picks"], example["bans"])
    b = M.champion_meta(example["games"], ctx, example["picks"], example["bans"])
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_player_bans_against(example):
    e = example
    dim = M.dim_player(M.player_champion_pools(e["enriched"], e["games"]), e["roles"], e["players"])
    out = M.player_bans_against(e["enriched"], dim, e["bans"], e["roles"])
    rows = {(r.player_name, r.banned_champion, r.times_banned, r.pct_of_bans) for r in out.collect()}
    assert rows == {("Ana", "Orianna", 1, 0.5), ("Ana", "Syndra", 1, 0.5), ("Jo", "Orianna", 1, 1.0)}


def test_game_stats(example):
    rows = M.game_stats(example["games"], example["matches"]).collect()
    assert len(rows) == 8 and sum(r.tournament is not None for r in rows) == 6
    by_id = M.game_stats_by_match_id(example["games"], example["matches"]).collect()
    assert len(by_id) == 8 and sum(r.tournament is not None for r in by_id) == 4


def test_champion_meta(example):
    e = example
    out = M.champion_meta(e["games"], e["enriched"], e["picks"], e["bans"])
    got = {(r.season, r.champion): (r.games_picked, r.games_banned, r.pick_rate, r.ban_rate,
                                    r.presence_rate, r.win_rate) for r in out.collect()}
    assert got == {
        ("S16", "Ahri"): (3, 0, 1.0, 0.0, 1.0, 0.333),
        ("S16", "Jinx"): (2, 1, 0.667, 0.333, 1.0, 0.5),
        ("S16", "Lee Sin"): (1, 1, 0.333, 0.333, 0.667, 1.0),
        ("S16", "Orianna"): (0, 1, 0.0, 0.333, 0.333, None),
        ("S16", "Syndra"): (0, 1, 0.0, 0.333, 0.333, None),
        ("S16", "Zed"): (1, 2, 0.333, 0.667, 1.0, 1.0),
        (None, "Ahri"): (1, 1, 1.0, 1.0, 2.0, 1.0),
        (None, "Jinx"): (1, 0, 1.0, 0.0, 1.0, 0.0),
        (None, "Zed"): (0, 1, 0.0, 1.0, 1.0, None),
    }


def test_draft_events_equal_picks_and_bans(example):
    events = M.draft_events(example["games"])
    union = M._draft_events(example["picks"], example["bans"])
    assert sorted(map(tuple, events.collect())) == sorted(map(tuple, union.collect()))


def test_player_champion_stats(example):
    stats = M.player_champion_stats(example["enriched"], example["games"])
    got = {(r.player_name, r.team, r.champion, r.season): (r.region, r.games_played, r.wins, r.win_rate, r.avg_kda) for r in stats.collect()}
    assert got == {
        ("Ana", "A", "Ahri", "S16"): ("KR", 2, 1, 0.5, 3.83), ("Ana", "B", "Zed", "S16"): ("KR", 1, 1, 1.0, 2.5),
        ("Bo", "B", "Jinx", "S16"): ("KR", 2, 1, 0.5, 5.38), ("Cy", "C", "Ahri", "S16"): ("KR", 1, 0, 0.0, 0.4),
        ("Jo", "A", "Lee Sin", "S16"): ("KR", 1, 1, 1.0, 3.5), ("Jo", "A", "Ahri", None): (None, 1, 1, 1.0, 2.0)}


def test_player_game_stats(example):
    stats = M.player_game_stats(example["player_games"].unionByName(
        example["player_games"].limit(1).withColumn("deaths", F.lit(None).cast("int"))))
    assert "team" not in stats.columns
    assert sorted((r.player_name, r.kda_calc) for r in stats.filter("kda_calc is not null").collect()) == [
        ("Ana", 0.67), ("Ana", 2.5), ("Ana", 7.0), ("Bo", 0.75), ("Bo", 10.0), ("Cy", 0.4), ("Jo", 2.0), ("Jo", 3.5)]
    assert stats.filter("kda_calc is null").count() == 1


def test_match_results_are_decided(example):
    open_match = example["matches"].limit(1).withColumn("winner", F.lit(None).cast("string"))
    results = M.match_results(example["matches"].unionByName(open_match))
    assert sorted((r.match_name, r.winner, r.loser, r.score, r.date, r.bo) for r in results.collect()) == [
        ("A vs B", "A", "B", "2 - 0", dt.date(2026, 1, 10), 3), ("B vs C", "B", "C", "1 - 0", dt.date(2026, 1, 20), 1)]


def test_season_statistics_need_enough_games(spark):
    games = spark.createDataFrame([(n, n) for n in (4, 5, 9, 10, None)], "games int, extras int")
    players = games.select("*", *[F.lit(1).alias(c) for c in M.PLAYER_SEASON_COLUMNS if c != "games"])
    assert [r.games for r in M.player_season_stats(players).collect()] == [10]
    assert sorted(r.games for r in M.team_season_stats(games).collect()) == [5, 9, 10]


def test_champion_roles(spark):
    picks = [("Ahri", "MID", 6), ("Ahri", "MID", 6), ("Ahri", "TOP", 5), ("Ahri", "ADC", 9), ("Zed", "MID", 8), ("Zed", "TOP", 4),
             ("Tie", "SUPPORT", 7), ("Tie", "JUNGLE", 7)]
    got = M.champion_roles(spark.createDataFrame(picks, "champion string, role string, picks int"))
    assert sorted(map(tuple, got.collect())) == [("Ahri", "MID", "ADC"), ("Tie", "JUNGLE", "SUPPORT"), ("Zed", "MID", "")]


def test_staging_views_need_their_key(example):
    lines = example["player_games"].unionByName(example["player_games"].limit(1).withColumn("player_name", F.lit(None).cast("string")))
    view = staging_view(lines, "player_games")
    assert view.count() == 8 and "team" not in view.columns

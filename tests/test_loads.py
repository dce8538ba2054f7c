"""Typed loads on dirty raw rows."""

import datetime as dt

from pyspark.sql import functions as F

from matchlake.plans import loads as L
from matchlake.plans import ingest as I


def raw(spark, name, rows):
    cols = list(I.RAW_COLUMNS[name]) + ["extras"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 ", ".join(f"`{c}` string" for c in cols))


def test_load_games_types_and_dedupes(spark):
    rows = [
        dict(team="A", game_url="g1", result="WIN", kills="12", gold="64.1k", first_blood="True",
             first_tower="None", picks="['Lee Sin', \"Kai'Sa\"]", bans="['No ban']", extras=""),
        dict(team="A", game_url="g1", result="WIN", kills="12", gold="64.1k", first_blood="True",
             first_tower="None", picks="['Lee Sin', \"Kai'Sa\"]", bans="['No ban']", extras=""),
        dict(team="", game_url="g1", kills="3"),
        dict(team="B", game_url=None, kills="3"),
        dict(team="B", game_url="g1", result="LOSS", kills="+5", gold="900", first_blood="yes",
             picks="None", bans="[]", extras='{"side": "red"}'),
    ]
    out = {r.team: r for r in L.load_games(raw(spark, "games", rows)).collect()}
    assert set(out) == {"A", "B"}
    a, b = out["A"], out["B"]
    assert (a.kills, a.gold, a.first_blood, a.first_tower) == (12, 64100, True, None)
    assert a.picks == ["Lee Sin", "Kai'Sa"] and a.bans == ["No ban"] and a.extras is None
    assert (b.kills, b.gold, b.first_blood, b.picks, b.bans) == (None, 900, False, None, [])
    assert b.extras == {"side": "red"}


def test_load_matches_keys_on_parsed_date(spark):
    rows = [dict(match_name="A vs B", tournament="T", date="TBD", winner="None", BO="3", game_urls="[]"),
            dict(match_name="A vs B", tournament="T", date="", winner="A", BO="+3", game_urls="x"),
            dict(match_name="A vs B", tournament="T", date="2026-01-10", winner="", BO="1",
                 game_urls="['u1', 'u2']"),
            dict(match_name="", tournament="T", date="2026-01-10")]
    out = L.load_matches(raw(spark, "matches", rows)).orderBy(F.col("date").asc_nulls_first()).collect()
    assert len(out) == 2
    assert out[0].date is None
    assert out[1].date == dt.date(2026, 1, 10) and out[1].winner is None and out[1].game_urls == ["u1", "u2"]


def test_load_tournaments_keeps_padding(spark):
    rows = [dict(trname="T", season="S9", region="KR", nbgames="31", firstgame="2024-02-30"),
            dict(trname=" T ", season="S9", region="KR", nbgames="-", firstgame="2019-01-10"),
            dict(trname="T", season="S9", region="KR", nbgames="31", firstgame="2024-02-30")]
    out = {r.tournament_name: r for r in L.load_tournaments(raw(spark, "tournaments", rows)).collect()}
    assert set(out) == {"T", " T "}
    assert out["T"].first_game is None and out["T"].number_of_games == 31
    assert out[" T "].number_of_games is None and out[" T "].first_game == dt.date(2019, 1, 10)


def test_load_player_games_none_names(spark):
    rows = [dict(game_url="g", game_number="1", player_name="None", team="A", champion="Ahri"),
            dict(game_url="g", game_number="1", player_name="Ana", team="A", champion="None", kills="1.0"),
            dict(game_url="g", game_number="x", player_name="Ana", team="A", champion="Zed")]
    out = L.load_player_games(raw(spark, "player_games", rows)).orderBy("champion").collect()
    assert len(out) == 2
    assert out[0].champion is None and out[0].kills is None and out[0].game_number == 1
    assert out[1].game_number is None


def test_load_teams_flattens_nested_extras(spark):
    rows = [dict(name="A", season="S16", split="ALL", games="5", gameDuration="32:15", winrate="60%",
                 extras='{"extras": "{\\"Elder%\\": \\"10%\\"}"}'),
            dict(name="B", season="S16", split="ALL", games="NaN", gameDuration="a:b",
                 extras='{"extras": ""}')]
    out = {r.team_name: r for r in L.load_teams(raw(spark, "teams", rows)).collect()}
    assert out["A"].extras == {"Elder%": "10%"} and out["A"].game_duration == 1935
    assert out["A"].winrate == 0.6
    assert out["B"].extras is None and out["B"].games is None


def test_load_champ_roles(spark):
    df = spark.createDataFrame([("Ahri", "MID", ""), ("Zed", "", "TOP"), (None, "MID", "")],
                               "champion_name string, primary_role string, secondary_role string")
    out = {r.champion_name: r for r in L.load_champ_roles(df).collect()}
    assert set(out) == {"Ahri", "Zed"}
    assert out["Ahri"].secondary_role is None and out["Zed"].primary_role == ""


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    from matchlake import jobs
    base = f"{data_dir}/odd"
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(map(str, jobs.champion_meta(spark, base).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    b = sorted(map(str, jobs.champion_meta(spark, base).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(a) > 0

"""Data quality checks on small tables made up for the tests."""

import datetime as dt
import json
import uuid

from matchlake import jobs
from matchlake.sources.tables import Lake

DAY = dt.date(2026, 1, 2)


def tables(spark):
    make = spark.createDataFrame
    return {
        "raw_matches": make([("A vs B", "Cup", "2026-01-02", "u1", "['g1', 'g2']"), ("A vs B", "Cup", "2026-01-02", "u2", "['g3']"),
                             ("A vs C", "Gone", "None", "u3", "broken"), ("A vs C", "Gone", "", None, None), ("", "Cup", "", "u4", "['g4']")],
                            "match_name string, tournament string, date string, match_url string, game_urls string"),
        "matches": make([("A vs B", "Cup", DAY), ("A vs C", "Gone", None), ("D vs E", None, None)], "match_name string, tournament string, date date"),
        "tournaments": make([("Cup",), ("Cup",), (None,)], "tournament_name string"),
        "games": make([("g1", "A", "WIN", ["x", "y "]), ("g1", "B", "LOSS", []), ("g2", "A", "WIN", ["x"]), ("g5", "A", "WIN", None), ("g5", "B", "WIN", ["x"])],
                      "game_url string, team string, result string, picks array<string>"),
        "player_games": make([("g1", 1, "p", "A", "y"), ("g1", 1, "q", "A", "x"), ("g1", 1, "r", "B", None), ("g2", 1, "p", "A", "z"),
                              ("g5", 1, "p", "A", "x"), ("g9", None, "p", "A", "x")],
                             "game_url string, game_number int, player_name string, team string, champion string"),
        "champ_roles": make([("x",), ("y",)], "champion_name string"),
    }


def test_checks_count_and_quarantine(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / uuid.uuid4().hex))
    got = {r.check: (r.checked, r.failed) for r in jobs.warehouse_checks_into(lake, **tables(spark)).collect()}
    assert got == {"match_tournament": (3, 2), "match_collapsed": (2, 1), "game_match": (3, 1), "game_sides": (3, 2),
                   "line_team": (6, 1), "line_champion": (5, 1), "line_draft": (3, 1)}
    failed = {(r.check, *json.loads(r.item).values()) for r in lake.read("monitoring", "quarantine").collect()}
    assert failed == {("match_tournament", "A vs C", "Gone", None), ("match_tournament", "D vs E", None, None),
                      ("match_collapsed", "A vs B", "Cup", "2026-01-02"), ("game_match", "g5"), ("game_sides", "g2"), ("game_sides", "g5"),
                      ("line_team", "g9", None, "p", "A"), ("line_champion", "g2", 1, "p", "A", "z"), ("line_draft", "g2", "A")}
    assert [(r.status, r.records_processed) for r in lake.run_log().collect()] == [("SUCCESS", 9)]


def test_empty_tables(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / uuid.uuid4().hex))
    got = jobs.warehouse_checks_into(lake, **{n: t.limit(0) for n, t in tables(spark).items()}).collect()
    assert len(got) == 7 and all((r.checked, r.failed) == (0, 0) for r in got)

"""Jobs over a small made-up page store, with the rows they should give."""

import datetime as dt

import pytest

from matchlake import jobs
from matchlake.functions import columns as C
from matchlake.operators.extract import SITE, TEAM_LABELS
from matchlake.plans import ingest as I
from matchlake.sources.tables import Lake

STATS = "table_list playerslist tablesaw trhover"
SEASONS = "".join(f"<li class='season-link'><a onclick='go(\"S{n}\")'>{n}</a></li>" for n in (5, 4, 3, 2)) + "<li class='season-link'><a>all</a></li>"
FILTERS = ("<table class='region_filter'><tr><td><a href='/season-S5/'>5</a><a href='/x/'>x</a></td></tr></table>"
           "<table class='region_filter'><tr><td><a href='/split-ALL/'>a</a><a href='/split-Pre-Season/'>p</a>"
           "<a href='/split-Summer/'>s</a></td></tr></table>"
           "<table class='region_filter'><tr><td><a>roles</a></td></tr></table>")


def match_row(link, one, two, won, score="2 - 1"):
    marks = [" class='text_victory'" if won == n else "" for n in (1, 2)]
    return (f"<tr><td><a href='{link}'>{one} vs {two}</a></td><td{marks[0]}>{one}</td><td>{score}</td><td{marks[1]}>{two}</td>"
            "<td>WEEK1</td><td>14.1</td><td>2024-01-02</td></tr>")


def match_list(*rows):
    return f"<table class='table_list'><tr><th>Game</th></tr>{''.join(rows)}<tr><td>short</td></tr></table>"


def menu(*numbers):
    return "<ul>" + "".join(f"<li class='game-menu-button'><a href='../game/stats/{n}/page-game/'>Game</a></li>" for n in numbers) + "</ul>"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    numbers = "".join(f"<td>{i}</td>" for i in range(24))
    players = (f"<table class='{STATS}'><tr><th>Player</th></tr><tr><td><a href='./player-stats/7/'>Ana</a></td><td><span>KR</span></td>{numbers}</tr>"
               "<tr><td>short</td></tr></table>")
    teams = (f"<table class='{STATS}'><tr><th>Name</th><th>Games</th><th>Elder%</th><th>Games</th><th>CSM</th></tr>"
             "<tr><td>Foxes</td><td>3</td><td>10%</td><td>4</td></tr><tr><td></td><td>1</td></tr></table>")
    tournaments = '[{"trname": "Cup & Co", "region": "EU", "nbgames": "3", "prize": "10"}, {"trname": "League"}]'
    summary = f"{SITE}/game/stats/11/page-summary/"
    pages = [
        ("seasons", "s", {}, 200, SEASONS, 1), ("filters", "f", {}, 200, FILTERS, 1),
        ("tournaments", "t", {"season": "S5"}, 200, tournaments, 1), ("tournaments", "t", {"season": "S4"}, 500, tournaments, 1),
        ("players", "p", {"season": "S5", "split": "Summer"}, 200, players, 1),
        ("teams", "e", {"season": "S5", "split": "ALL"}, 200, teams, 1),
        ("matchlist", "m", {"tournament": "Cup & Co"}, 200, match_list(
            match_row("../game/stats/11/page-preview/", "A", "B", 2), match_row(f"{SITE}/game/stats/13/page-game/", "B", "C", 0, "1 - 1")), 1),
        ("matchlist", "m", {"tournament": "League"}, 404, "", 1),
        ("matchlist", "m", {"tournament": "League"}, 200, match_list(match_row("../game/stats/11/page-summary/", "D", "E", 1)), 3),
        ("match", summary, {}, 200, menu(9), 1), ("match", summary, {}, 200, menu(11, 12), 2), ("match", summary, {}, 500, menu(8), 3)]
    rows = [(i, url, kind, params, status, body, dt.datetime(2024, 1, day)) for i, (kind, url, params, status, body, day) in enumerate(pages, 1)]
    spark.createDataFrame(rows, "page_id long, url string, kind string, params map<string,string>, status int, body string, fetched_at timestamp") \
        .write.parquet(f"{folder}/fetched_pages.parquet")
    spark.createDataFrame([(n, "", "", "", "", "", "S5", "") for n in ("Cup & Co", "League", "Never, fetched*")],
                          ", ".join(f"{c} string" for c in (*I.RAW_COLUMNS["tournaments"], "extras"))).write.parquet(f"{folder}/raw_tournaments.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def test_seasons_and_filter_options(spark, store):
    assert rows(jobs.extract_seasons(spark, store)) == [(1, i, f"S{n}") for i, n in enumerate((5, 4, 3, 2), 1)]
    assert rows(jobs.extract_filter_options(spark, store)) == [
        (2, "season", 1, "S5"), (2, "split", 1, "ALL"), (2, "split", 2, "Pre-Season"), (2, "split", 3, "Summer")]


def test_tournaments(spark, store):
    assert rows(jobs.extract_tournaments(spark, store)) == [
        (3, 1, "S5", "Cup & Co", "EU", "3", None, None, None, {"prize": "10"}), (3, 2, "S5", "League", *[None] * 5, {})]
    assert rows(jobs.scrape_tournaments(spark, store), "trname", "region", "season", "extras") == [
        ("Cup & Co", "EU", "S5", '{"prize":"10"}'), ("League", "", "S5", "")]


def test_player_statistics(spark, store):
    want = ("Ana", "./player-stats/7/", "KR", *map(str, range(24)), "S5", "Summer")
    assert rows(jobs.extract_player_stats(spark, store)) == [(5, 2, *want)]
    assert rows(jobs.scrape_players(spark, store)) == [(*want, "")]


def test_team_statistics_keep_the_last_of_repeated_labels(spark, store):
    got = jobs.extract_team_stats(spark, store)
    assert rows(got, "page_id", "row_number", "name", "season", "games", "cspm", "split", "extras") == [
        (6, 2, "Foxes", "S5", "4", None, "ALL", {"Elder%": "10%"})]
    assert len(got.columns) == len(TEAM_LABELS) + 4
    assert rows(jobs.scrape_teams(spark, store), "name", "games", "cspm", "extras") == [
        ("Foxes", "4", "", '{"extras":"{\\"Elder%\\":\\"10%\\"}"}')]


def test_matches_and_their_games(spark, store):
    match = lambda n: f"{SITE}/game/stats/{n}/page-summary/"
    games = [f"{SITE}/game/stats/{n}/page-game/" for n in (9, 11, 12)]
    assert rows(jobs.extract_game_links(spark, store)) == [(10, match(11), games[:1]), (11, match(11), games[1:])]
    rest = ("WEEK1", "14.1", "2024-01-02")
    assert rows(jobs.extract_matches(spark, store)) == [
        (7, 2, "Cup & Co", "A vs B", match(11), "A", "B", "B", "A", "2 - 1", *rest, 3, games[1:]),
        (7, 3, "Cup & Co", "B vs C", match(13), "B", "C", None, None, "1 - 1", *rest, 1, []),
        (9, 2, "League", "D vs E", match(11), "D", "E", "D", "E", "2 - 1", *rest, 3, games[1:])]
    assert rows(jobs.winner_loser(spark, store)) == [(7, 2, "A", "B", "B", "A"), (7, 3, "B", "C", None, None), (9, 2, "D", "E", "D", "E")]
    assert (10, "game", "../game/stats/9/page-game/", games[0]) in rows(jobs.canonical_url(spark, store))


def test_winner_is_the_first_marked_team(spark):
    df = spark.createDataFrame([("A", "B", "x text_victory", "text_victory"), ("A", "B", None, "text_victory"), ("A", "B", "", None)], "a string, b string, c string, d string")
    assert [tuple(r[0]) for r in df.select(C.winner_loser("a", "b", "c", "d")).collect()] == [("A", "B"), ("B", "A"), (None, None)]


def test_failed_match_lists_are_recorded_and_replayed(spark, store, tmp_path):
    scraped = jobs.scrape_matches(spark, store)
    assert rows(scraped, "match_name", "winner", "BO") == [("A vs B", "B", "3"), ("B vs C", "", "1")]
    assert rows(jobs.dead_letters(spark, store), "pipeline_name", "identifier", "retried") == [
        ("scrape_matches", "League", False), ("scrape_matches", "Never, fetched*", False)]
    lake = Lake(spark, str(tmp_path))
    lake.overwrite(scraped, "raw", "matches")
    then = dt.datetime(2024, 1, 2)
    lake.append_ledger(spark.createDataFrame(
        [("scrape_matches", "League", then, False), ("scrape_matches", "Never, fetched*", then, False), ("scrape_matches", "Cup & Co", then, True)],
        "pipeline_name string, identifier string, timestamp timestamp, retried boolean"))
    pages = jobs.Raw(spark, store).pages
    assert rows(jobs.retry_failed_matches_into(lake, pages), "tournament", "match_name") == [("League", "D vs E")]
    assert {r.retried for r in lake.ledger().collect()} == {True} and lake.read("raw", "matches").count() == 3
    assert jobs.retry_failed_matches_into(lake, pages).count() == 0


def test_worklists(spark, store):
    prefix = f"{SITE}/tournament/tournament-matchlist/"
    assert rows(jobs.tournament_worklist(spark, store)) == [
        ("Cup & Co", prefix + "Cup%20%26%20Co/"), ("League", prefix + "League/"), ("Never, fetched*", prefix + "Never%2C%20fetched%2A/")]
    work = rows(jobs.stats_worklist(spark, store), "kind", "season", "split", "url")
    assert [w[:3] for w in work if w[0] == "teams"] == [("teams", "S2", s) for s in sorted(I.TEAM_SPLITS)]
    assert len([w for w in work if w[0] == "players"]) == 4 * 3
    assert ("players", "S5", "Summer", f"{SITE}/players/list/season-S5/split-Summer/tournament-ALL/") in work


def test_raw_rows_are_text(spark):
    df = spark.createDataFrame([(1, True, ["it's", "b"], 7, None), (None, None, None, None, "x")], "kills int, first_blood boolean, picks array<string>, elders int, note string")
    landed = I.land_raw(df, ("kills", "first_blood", "picks", "gold"))
    assert rows(landed) == [("", "", "", "", '{"elders":"","note":"x"}'), ("1", "True", '["it\'s", \'b\']', "", '{"elders":"7","note":""}')]

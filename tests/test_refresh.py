"""Refreshed player statistics: versions of the table and the differences between them."""

import datetime
import uuid

import pytest

from matchlake import jobs
from matchlake.operators.extract import PLAYER_STAT_FIELDS
from matchlake.plans.ingest import RAW_COLUMNS
from matchlake.plans.loads import load_players
from matchlake.sources.tables import Lake

PAGE = "page_id long, url string, kind string, params map<string,string>, status int, body string, fetched_at timestamp"


def player_page(page_id, day, players, season="S16", split="Spring", status=200):
    """A made-up player list: name, id and games of each player, all other numbers 50%."""
    rows = "".join(
        f"<tr><td><a href='./player-stats/{number}/x/'>{name}</a><td><span>Peru</span><td>{games}" + "<td>50%" * 23 + "</tr>"
        for name, number, games in players)
    body = f"<table class='table_list playerslist tablesaw trhover'><tr><th>Player</th></tr>{rows}</table>"
    return (page_id, "u", "players", {"season": season, "split": split}, status, body, datetime.datetime(2026, 1, day))


def raw_player(name, number, games, **other):
    row = dict.fromkeys(RAW_COLUMNS["players"], "50%") | {
        "name": name, "link": f"./player-stats/{number}/x/", "country": "Peru", "games": games, "season": "S16", "split": "Spring"}
    return (row | other | {"extras": ""})


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / uuid.uuid4().hex))
    landed = [raw_player("Ann", 1, "10"), raw_player("Bo", 2, "20"), raw_player("Cy", 3, "30", country="Chile", kp="")]
    lake.overwrite(load_players(spark.createDataFrame(landed)), "typed", "players")
    return lake


def test_refresh_tells_what_changed(spark, lake):
    pages = spark.createDataFrame([
        player_page(1, 1, [("Ann", 1, 10), ("Cy", 3, 99), ("Old", 4, 1)]),
        player_page(2, 3, [("Cy", 3, 31), ("Dee", 5, 5)]),
        player_page(3, 2, [("Cy", 3, 77)]),
        player_page(4, 9, [("Bo", 2, 1)], status=500)], PAGE)
    reading = lake.read("typed", "players")
    changes = jobs.refresh_player_stats_into(lake, lambda: pages)
    assert sorted((r.player_name, r.player_id, r.season, r.split, r.change, r.changed_columns) for r in changes.collect()) == [
        ("Bo", 2, "S16", "Spring", "removed", []), ("Cy", 3, "S16", "Spring", "changed", ["country", "games", "kp"]),
        ("Dee", 5, "S16", "Spring", "added", []), ("Old", 4, "S16", "Spring", "added", [])]
    assert {r.player_name: r.games for r in lake.read("typed", "players").collect()} == {"Ann": 10, "Cy": 31, "Dee": 5, "Old": 1}
    assert {r.player_name for r in reading.collect()} == {"Ann", "Bo", "Cy"} == \
        {r.player_name for r in lake.read("typed", "players", version=1).collect()}
    assert jobs.refresh_player_stats_into(lake, lambda: pages).count() == 0
    assert [r.status for r in lake.run_log().collect()] == ["SUCCESS", "SUCCESS"]
    with pytest.raises(LookupError, match="no version 9"):
        lake.read("typed", "players", version=9)


def test_failed_refresh_is_logged_and_changes_nothing(spark, lake):
    with pytest.raises(Exception):
        jobs.refresh_player_stats_into(lake, lambda: spark.read.parquet(lake.root + "/absent"))
    assert [r.status for r in lake.run_log().collect()] == ["FAILED"] and list(lake.versions("typed", "players")) == [1]


def test_every_extracted_statistic_is_typed(spark):
    row = load_players(spark.createDataFrame([raw_player("Ann", 1, "1,0", kda="2.5", gpm="-7.", dpm=".5", solo_kills="+5")])).head()
    assert (row.player_id, row.games, row.kda, row.gpm, row.dpm, row.solo_kills, row.vision_pct) == (1, None, 2.5, -7.0, None, None, 0.5)
    assert len(PLAYER_STAT_FIELDS) == 24 and row.fb_victim_pct == row.gold_pct == 0.5


def test_matches_scraped_from_a_missing_store_are_logged_as_failed(spark, tmp_path):
    with pytest.raises(Exception):
        jobs.scrape_matches(spark, str(tmp_path / "absent"))
    assert Lake(spark).run_log().filter("pipeline_name = 'scrape_matches' and status = 'FAILED'").count() > 0

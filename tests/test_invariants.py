"""Invariants of the jobs over the landed test tables, including the odd copy."""

import pytest
from pyspark.sql import functions as F

from matchlake import jobs

FOLDERS = ["sf0.01", "odd"]

KEYS = {
    "load_tournaments": ["tournament_name", "season", "region"],
    "load_players": ["player_name", "player_id", "season", "split"],
    "load_teams": ["team_name", "season", "split"],
    "load_matches": ["match_name", "tournament", "date"],
    "load_games": ["team", "game_url"],
    "load_player_games": ["game_url", "game_number", "player_name", "team"],
    "load_champ_roles": ["champion_name"],
    "champion_meta": ["champion", "season", "region", "patch"],
    "team_draft_tendencies": ["team", "champion"],
    "player_champion_pools": ["player_name", "team", "team_side", "champion"],
    "player_champion_stats": ["player_name", "team", "champion", "season", "region"],
    "dim_player": ["player_name"],
    "current_rosters": ["team", "player_name"],
    "player_bans_against": ["player_name", "banned_champion", "season", "region"],
    "extract_matches": ["page_id", "row_number"],
    "extract_team_games": ["page_id", "team"],
    "extract_player_games": ["page_id", "team_side", "line"],
    "champion_roles": ["champion_name"],
    "pending_games": ["game_url"],
    "stats_worklist": ["kind", "season", "split", "role"],
}


def unique(df, keys):
    cols = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    return df.groupBy(*cols).count().filter("count > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_unique(spark, data_dir, folder, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/{folder}")
    assert unique(df, KEYS[name])


@pytest.mark.parametrize("folder", FOLDERS)
def test_rosters(spark, data_dir, folder):
    r = jobs.current_rosters(spark, f"{data_dir}/{folder}")
    assert r.groupBy("team").count().filter("count > 5").count() == 0
    assert r.groupBy("player_name").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_ban_shares_sum_to_one(spark, data_dir, folder):
    b = jobs.player_bans_against(spark, f"{data_dir}/{folder}")
    sums = b.groupBy("player_name", F.coalesce("season", F.lit("?"))).agg(F.sum("pct_of_bans").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 0.01 * 20).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_enriched_keeps_every_line(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert jobs.player_games_enriched(spark, base).count() >= jobs.Raw(spark, base).typed("player_games").count()
    assert jobs.game_stats(spark, base).count() >= jobs.Raw(spark, base).typed("games").count()

"""Data quality checks across the typed tables.

Every check gives one row per item it examines: ``check``, ``item`` (the
item's key as JSON) and ``failed``. Typed rows count as they are; lists and
dates of raw matches are read like those of the typed ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import columns as C
from matchlake.plans.ingest import listed_game_urls
from matchlake.plans.models import draft_picks

CHECKS = ("match_tournament", "match_collapsed", "game_match", "game_sides", "line_team", "line_champion", "line_draft")

#: Typed tables that the checks read.
TABLES = ("tournaments", "matches", "games", "player_games", "champ_roles")

MATCH = ("match_name", "tournament", "date")
LINE = ("game_url", "game_number", "player_name", "team")


def _items(rows: DataFrame, check: str, key: tuple[str, ...], failed: Column) -> DataFrame:
    item = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
    return rows.select(F.lit(check).alias("check"), item.alias("item"), F.coalesce(failed, F.lit(False)).alias("failed"))


def _unmatched(rows: DataFrame, known: DataFrame, check: str, key: tuple[str, ...]) -> DataFrame:
    """Items of ``rows`` that fail when no row of ``known`` has the same values in its columns."""
    found = known.distinct().withColumn("found", F.lit(True))
    return _items(rows.join(found, known.columns, "left"), check, key, F.col("found").isNull())


def examined_items(tournaments: DataFrame, matches: DataFrame, games: DataFrame, player_games: DataFrame,
                   champ_roles: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """All items of all checks.

    * ``match_tournament``: a match names a known tournament.
    * ``match_collapsed``: one match key stands for one match page, not for
      several rematches of a day.
    * ``game_match``: some match lists the game.
    * ``game_sides``: a game has two rows, a winner and a loser.
    * ``line_team``: a player line's team has a row for that game.
    * ``line_champion``: a line's champion has a role.
    * ``line_draft``: a team's lines show the champions that it picked.
    """
    urls = raw_matches.filter("match_name != ''").withColumn("date", C.parse_date("date")) \
        .groupBy(*MATCH).agg((F.min("match_url") != F.max("match_url")).alias("several"))
    sides = games.groupBy("game_url").agg(
        ((F.count("*") == 2) & (F.count_if(F.col("result") == "WIN") == 1) & (F.count_if(F.col("result") == "LOSS") == 1)).alias("complete"))

    def champions(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("game_url", "team").agg(F.array_sort(F.collect_set("champion")).alias(name))

    drafts = games.filter("picks is not null").select("game_url", "team") \
        .join(champions(player_games, "played"), ["game_url", "team"]) \
        .join(champions(draft_picks(games), "picked"), ["game_url", "team"], "left")
    checks = [
        _unmatched(matches, tournaments.select(F.col("tournament_name").alias("tournament")), "match_tournament", MATCH),
        _items(urls, "match_collapsed", MATCH, F.col("several")),
        _unmatched(sides, listed_game_urls(raw_matches), "game_match", ("game_url",)),
        _items(sides, "game_sides", ("game_url",), ~F.col("complete")),
        _unmatched(player_games, games.select("game_url", "team"), "line_team", LINE),
        _unmatched(player_games.filter("champion is not null"), champ_roles.select(F.col("champion_name").alias("champion")),
                   "line_champion", (*LINE, "champion")),
        _items(drafts, "line_draft", ("game_url", "team"), F.col("played") != F.coalesce("picked", F.array().cast("array<string>"))),
    ]
    return reduce(DataFrame.union, checks)

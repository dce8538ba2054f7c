"""Typed loads: raw all-string tables to typed tables with one row per key.

Each load selects and renames, drops rows without their required key,
de-duplicates on the typed key while the other columns are still text, and
then types those columns.  Parsing never fails: text that does not fit gives
NULL.  Writing the result is left to ``sources.tables``; the functions here
only build plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import columns as C
from matchlake.operators.dedupe import one_per_key


def _present(*cols):
    cond = None
    for c in cols:
        part = F.col(c).isNotNull() & (F.col(c) != "")
        cond = part if cond is None else cond & part
    return cond


def load_tournaments(raw: DataFrame) -> DataFrame:
    """Tournaments keyed by name (as stored, padding kept), season and region."""
    df = raw.filter(_present("trname")).select(
        F.col("trname").alias("tournament_name"), "season", "region",
        "nbgames", "avgtime", "firstgame", "lastgame", "extras")
    df = one_per_key(df, ["tournament_name", "season", "region"])
    return df.select(
        "tournament_name", "region", "season",
        C.clean_int("nbgames").alias("number_of_games"),
        C.clean_int("avgtime").alias("game_duration"),
        C.parse_date("firstgame").alias("first_game"),
        C.parse_date("lastgame").alias("last_game"),
        C.json_map("extras").alias("extras"))


#: Raw player columns, their typed names, and how each is parsed.
PLAYER_COLUMNS = (
    ("games", "games", "int"), ("winrate", "winrate", "pct"), ("kda", "kda", "float"),
    ("avg_kills", "avg_kills", "float"), ("avg_deaths", "avg_deaths", "float"),
    ("avg_assists", "avg_assists", "float"), ("csm", "csm", "float"), ("gpm", "gpm", "float"),
    ("kp", "kp", "pct"), ("dmg_pct", "dmg_pct", "pct"), ("gold_pct", "gold_pct", "pct"),
    ("v_pct", "vision_pct", "pct"), ("dpm", "dpm", "float"), ("vspm", "vspm", "float"),
    ("wpm", "wpm", "float"), ("wcpm", "wcpm", "float"), ("vwpm", "vwpm", "float"),
    ("gd15", "gd15", "float"), ("csd15", "csd15", "float"), ("xpd15", "xpd15", "float"),
    ("fb_pct", "fb_pct", "pct"), ("fb_victim_pct", "fb_victim_pct", "pct"),
    ("penta_kills", "penta_kills", "int"), ("solo_kills", "solo_kills", "int"),
)

_PARSERS = {"int": C.clean_int, "duration": C.parse_duration,
            "pct": C.parse_percent, "float": C.clean_float}


def load_players(raw: DataFrame) -> DataFrame:
    """Per-season player statistics keyed by name, player id, season and split."""
    df = raw.filter(_present("name")).withColumn("player_id", C.url_id("link")) \
        .withColumnRenamed("name", "player_name")
    df = one_per_key(df, ["player_name", "player_id", "season", "split"])
    return df.select(
        "player_name", "player_id", "link", "country", "season", "split",
        *[_PARSERS[kind](src).alias(dst) for src, dst, kind in PLAYER_COLUMNS],
        C.json_map("extras").alias("extras"))


#: Raw team columns renamed to their typed names, with how each is parsed.
TEAM_COLUMNS = (
    ("games", "games", "int"), ("gameDuration", "game_duration", "duration"),
    ("winrate", "winrate", "pct"), ("first_pick_pct", "first_pick_pct", "pct"),
    ("blue_side_pct", "blue_side_pct", "pct"), ("FBpercent", "fb_pct", "pct"),
    ("FTpercent", "ft_pct", "pct"), ("dragPercent", "drag_pct", "pct"),
    ("heraldPercent", "herald_pct", "pct"), ("baronPercent", "baron_pct", "pct"),
    ("kd", "kda", "float"), ("gpm", "gpm", "float"), ("gdm", "gdm", "float"),
    ("killsPerGame", "kills_per_game", "float"), ("deathsPerGame", "deaths_per_game", "float"),
    ("towersKilled", "towers_killed", "float"), ("towersLost", "towers_lost", "float"),
    ("dragsPerGame", "drags_per_game", "float"), ("vgPerGame", "vg_per_game", "float"),
    ("avgDrags15", "avg_drags15", "float"), ("TDat15", "td_at15", "float"),
    ("GDat15", "gd_at15", "float"), ("platesPerGame", "plates_per_game", "float"),
    ("baronPergame", "baron_per_game", "float"), ("cspm", "cspm", "float"),
    ("dpm", "dpm", "float"), ("wpm", "wpm", "float"),
    ("visionWardsPM", "vision_wards_pm", "float"),
    ("wardsClearedPM", "wards_cleared_pm", "float"),
)

def team_extras(c) -> F.Column:
    """Team extras are a JSON object whose ``extras`` key holds JSON text: flatten it."""
    outer = C.json_map(c)
    inner = F.when(F.map_contains_key(outer, "extras"), C.json_map(outer["extras"])).otherwise(outer)
    return F.when(F.size(inner) > 0, inner)


def load_teams(raw: DataFrame) -> DataFrame:
    """Per-season team statistics keyed by team name, season and split (``ALL`` kept)."""
    df = raw.filter(_present("name")).withColumnRenamed("name", "team_name")
    df = one_per_key(df, ["team_name", "season", "split"])
    return df.select(
        "team_name", "season", "split", "region",
        *[_PARSERS[kind](src).alias(dst) for src, dst, kind in TEAM_COLUMNS],
        team_extras("extras").alias("extras"))


def load_matches(raw: DataFrame) -> DataFrame:
    """Matches keyed by name, tournament and date; same-day rematches collapse."""
    df = raw.filter(_present("match_name")).withColumn("date_key", C.parse_date("date")) \
        .drop("date")
    df = one_per_key(df, ["match_name", "tournament", "date_key"])
    return df.select(
        "match_name", "tournament", "match_url", "team1", "team2",
        C.null_if_missing("winner", ("", "None")).alias("winner"),
        C.null_if_missing("loser", ("", "None")).alias("loser"),
        "score", "match_type", "patch", F.col("date_key").alias("date"),
        C.clean_int("BO").alias("bo"), C.parse_list("game_urls").alias("game_urls"),
        C.json_map("extras").alias("extras"))


def load_games(raw: DataFrame) -> DataFrame:
    """Team-game rows keyed by team and game URL."""
    df = raw.filter(_present("game_url", "team"))
    df = one_per_key(df, ["team", "game_url"])
    return df.select(
        "team", "game_url", "result",
        *[C.clean_int(c).alias(c) for c in ("kills", "towers", "dragons", "barons")],
        C.parse_gold("gold").alias("gold"),
        C.parse_flag("first_blood").alias("first_blood"),
        C.parse_flag("first_tower").alias("first_tower"),
        *[C.parse_list(c).alias(c) for c in ("dragon_types", "bans", "picks")],
        C.json_map("extras").alias("extras"))


def player_lines(raw: DataFrame) -> DataFrame:
    """Raw player lines that name their game, player and team, none merged."""
    return raw.withColumn("player_name", C.null_if_missing("player_name", ("", "None"))) \
        .withColumn("champion", C.null_if_missing("champion", ("", "None"))) \
        .filter(_present("game_url", "player_name", "team"))


def load_player_games(raw: DataFrame) -> DataFrame:
    """Player lines keyed by game URL, game number, player and team."""
    df = player_lines(raw) \
        .withColumn("game_number_key", C.clean_int("game_number")).drop("game_number")
    df = one_per_key(df, ["game_url", "game_number_key", "player_name", "team"])
    return df.select(
        "game_url", F.col("game_number_key").alias("game_number"), "player_name", "team",
        "team_side", "champion",
        *[C.clean_int(c).alias(c) for c in ("kills", "deaths", "assists", "cs")],
        C.json_map("extras").alias("extras"))


def load_champ_roles(raw: DataFrame) -> DataFrame:
    """Champion roles, one per champion; an empty secondary role becomes NULL."""
    df = raw.filter(F.col("champion_name").isNotNull() & F.col("primary_role").isNotNull())
    df = one_per_key(df.select("champion_name", "primary_role", "secondary_role"), ["champion_name"])
    return df.select("champion_name", "primary_role",
                     C.null_if_missing("secondary_role", ("",)).alias("secondary_role"))


LOADS = {
    "tournaments": load_tournaments, "players": load_players, "teams": load_teams,
    "matches": load_matches, "games": load_games, "player_games": load_player_games,
    "champ_roles": load_champ_roles,
}

#: Staging projections: the typed columns each view exposes, and its non-NULL key.
STAGING = {
    "tournaments": (["tournament_name", "region", "season", "number_of_games", "game_duration",
                     "first_game", "last_game"], "tournament_name"),
    "players": (["player_name", "country", "season", "split", "games", "winrate", "kda",
                 "avg_kills", "avg_deaths", "avg_assists", "csm", "gpm", "kp", "dmg_pct",
                 "gold_pct", "vision_pct", "dpm", "vspm", "wpm", "wcpm", "vwpm", "gd15", "csd15",
                 "xpd15", "fb_pct", "fb_victim_pct", "penta_kills", "solo_kills"], "player_name"),
    "teams": (["team_name", "season", "split", "region", "games", "game_duration", "winrate",
               "first_pick_pct", "blue_side_pct", "fb_pct", "ft_pct", "drag_pct", "herald_pct",
               "baron_pct", "kda", "gpm", "gdm", "kills_per_game", "deaths_per_game",
               "towers_killed", "towers_lost", "drags_per_game", "vg_per_game", "avg_drags15",
               "td_at15", "gd_at15", "plates_per_game", "baron_per_game", "cspm", "dpm", "wpm",
               "vision_wards_pm", "wards_cleared_pm"], "team_name"),
    "matches": (["match_name", "tournament", "match_url", "team1", "team2", "winner", "loser",
                 "score", "match_type", "patch", "date", "bo", "game_urls"], "match_name"),
    "games": (["team", "game_url", "result", "kills", "towers", "dragons", "barons", "gold",
               "first_blood", "first_tower", "dragon_types", "bans", "picks"], "game_url"),
    "player_games": (["game_url", "game_number", "player_name", "team_side", "champion",
                      "kills", "deaths", "assists", "cs"], "player_name"),
    "champ_roles": (["champion_name", "primary_role", "secondary_role"], "champion_name"),
}


def staging_view(typed: DataFrame, name: str) -> DataFrame:
    """The staging projection of typed table ``name``: no extras, a non-NULL key."""
    cols, key = STAGING[name]
    return typed.filter(F.col(key).isNotNull()).select(*cols)

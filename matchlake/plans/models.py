"""Analytic models over the typed tables.

Dependencies::

    player_games, matches, tournaments -> player_games_enriched
    games -> draft_picks, draft_bans          role picks -> champion_roles
    enriched -> current_rosters               enriched, games -> pools, stats
    pools, champ_roles, players -> dim_player
    enriched, picks, bans -> team_draft_tendencies
    games, enriched, picks, bans -> champion_meta
    enriched, dim_player, bans, champ_roles -> player_bans_against
    games, matches -> game_stats              player_games -> player_game_stats
    matches -> match_results   players -> player_season_stats   teams -> team_season_stats

Rates are rounded half up on the exact ratio (integer arithmetic), means of
counts likewise, and the mean KDA on an exact scaled sum; see
``functions.columns``.  Models that only need a game's context accept either
``player_games_enriched`` or the much narrower ``game_contexts``, which joins
once per (game, team) instead of once per player line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import columns as C
from matchlake.session import large_join

ROLES = ("TOP", "JUNGLE", "MID", "ADC", "SUPPORT")
DRAFT_PLACEHOLDERS = ("", "Noban", "No ban")
DEFAULT_SEASONS = ("S15", "S16")


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def _listed_games(matches: DataFrame, *cols) -> DataFrame:
    """One row per (match, game URL it lists); a URL listed twice by one match counts once."""
    return matches.select(*cols, F.explode(F.array_distinct("game_urls")).alias("game_url"))


def listed_contexts(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Every listed game with its match's tournament, patch and date and the
    tournament's season and region; the small tables meet before the games do."""
    t = tournaments.select("tournament_name", "season", "region")
    placed = matches.select("tournament", "patch", "date", "game_urls") \
        .join(t, F.col("tournament") == F.col("tournament_name"), "left")
    return _listed_games(placed, "tournament", "patch", "date", "season", "region")


def _role_rank(c):
    rank = F.lit(len(ROLES))
    for i, role in reversed(list(enumerate(ROLES))):
        rank = F.when(c == role, F.lit(i)).otherwise(rank)
    return rank


# -- enriched player lines --------------------------------------------------

def player_games_enriched(player_games: DataFrame, matches: DataFrame,
                          tournaments: DataFrame) -> DataFrame:
    """Every player line with its match's tournament, patch and date and the
    tournament's season and region; NULL where unmatched.

    A game listed by two matches, or a tournament name stored under two
    seasons or regions, yields one row per combination.
    """
    return large_join(player_games, listed_contexts(matches, tournaments), "game_url", "left") \
        .select("game_url", "game_number", "player_name", "team", "team_side", "champion",
                "kills", "deaths", "assists", "cs", "tournament", "patch", "date",
                "season", "region")


def game_contexts(player_games: DataFrame, matches: DataFrame,
                  tournaments: DataFrame) -> DataFrame:
    """Distinct (game_url, team) of the player lines with their match context.

    Equal to the distinct projection of ``player_games_enriched`` on these
    columns, but the joins run once per team-game instead of once per line.
    """
    teams = player_games.select("game_url", "team").distinct()
    return large_join(teams, listed_contexts(matches, tournaments), "game_url", "left") \
        .select("game_url", "team", "tournament", "patch", "date", "season", "region")


# -- drafts -----------------------------------------------------------------

def _draft(games: DataFrame, column: str, order_name: str) -> DataFrame:
    rows = games.select("game_url", "team", "result",
                        F.posexplode(column).alias("pos", "item"))
    champion = _trim_ws(F.col("item"))
    return rows.filter(F.col("item").isNotNull() & ~champion.isin(*DRAFT_PLACEHOLDERS)) \
        .select("game_url", "team", "result", champion.alias("champion"),
                (F.col("pos") + 1).cast("int").alias(order_name))


def draft_picks(games: DataFrame) -> DataFrame:
    """One row per picked champion with its 1-based position and a win flag."""
    win = F.when(F.col("result") == "WIN", 1).otherwise(0)
    return _draft(games, "picks", "pick_order").withColumn("win", win.cast("int"))


def draft_bans(games: DataFrame) -> DataFrame:
    """One row per banned champion with its 1-based position; gaps remain."""
    return _draft(games, "bans", "ban_order")


# -- rosters ----------------------------------------------------------------

def current_rosters(enriched: DataFrame, season: str = "S16", size: int = 5) -> DataFrame:
    """Each player's latest team in ``season``, then each team's ``size`` players
    with most games for it."""
    played = enriched.filter((F.col("season") == season) & F.col("player_name").isNotNull()
                             & F.col("team").isNotNull()) \
        .groupBy("player_name", "team") \
        .agg(F.count(F.lit(1)).alias("games_played"), F.max("date").alias("last_game"))
    by_player = Window.partitionBy("player_name").orderBy(
        F.col("last_game").desc_nulls_last(), F.col("games_played").desc(), F.col("team").asc())
    latest = played.withColumn("rn", F.row_number().over(by_player)).filter("rn = 1")
    by_team = Window.partitionBy("team").orderBy(F.col("games_played").desc(),
                                                 F.col("player_name").asc())
    return latest.withColumn("rn", F.row_number().over(by_team)).filter(F.col("rn") <= size) \
        .select("team", "player_name", "games_played", "last_game")


# -- champion pools and stats -----------------------------------------------

def _champion_measures(df: DataFrame, keys: list[str], last_played: bool) -> DataFrame:
    wins = F.sum(F.when(F.col("result") == "WIN", 1).otherwise(0)).cast("long")
    games = F.count(F.lit(1)).cast("long")
    measures = [
        games.alias("games_played"), wins.alias("wins"),
        C.half_up(wins, games, 3).alias("win_rate"),
        C.mean_half_up("kills", 2).alias("avg_kills"),
        C.mean_half_up("deaths", 2).alias("avg_deaths"),
        C.mean_half_up("assists", 2).alias("avg_assists"),
        C.mean_half_up("cs", 1).alias("avg_cs"),
        C.mean_kda_half_up("kills", "deaths", "assists", 2).alias("avg_kda"),
    ]
    if last_played:
        measures.append(F.max("date").alias("last_played"))
    return df.groupBy(*keys).agg(*measures)


def player_champion_pools(enriched: DataFrame, games: DataFrame,
                          seasons=DEFAULT_SEASONS) -> DataFrame:
    """Per player, team, side and champion in ``seasons``: games, wins and means.

    Lines without a team-game result row are dropped.
    """
    lines = enriched.filter(F.col("season").isin(*seasons) & F.col("player_name").isNotNull()
                            & F.col("champion").isNotNull())
    lines = large_join(lines, games.select("game_url", "team", "result"), ["game_url", "team"])
    return _champion_measures(lines, ["player_name", "team", "team_side", "champion"], True)


def player_champion_stats(enriched: DataFrame, games: DataFrame) -> DataFrame:
    """Per player, team, champion, season and region over all seasons.

    A line without a team-game result row counts as played and not won.
    """
    lines = enriched.filter(F.col("player_name").isNotNull() & F.col("champion").isNotNull())
    lines = large_join(lines, games.select("game_url", "team", "result"), ["game_url", "team"], "left")
    return _champion_measures(lines, ["player_name", "team", "champion", "season", "region"], False)


# -- player dimension -------------------------------------------------------

def season_number(c):
    """``S16`` to 16, so that seasons sort as numbers (S16 above S9)."""
    return F.nullif(F.regexp_extract(c, r"^S([0-9]+)", 1), F.lit("")).try_cast("int")


def dim_player(pools: DataFrame, champ_roles: DataFrame, players: DataFrame) -> DataFrame:
    """Players of the champion pools with a role-mapped champion: a stable key,
    latest country and main position."""
    roles = champ_roles.select("champion_name", "primary_role").filter(F.col("primary_role").isNotNull())
    role_games = pools.join(roles, F.col("champion") == F.col("champion_name")) \
        .groupBy("player_name", "primary_role").agg(F.sum("games_played").alias("role_games"))
    by_games = Window.partitionBy("player_name").orderBy(
        F.col("role_games").desc(), _role_rank(F.col("primary_role")), F.col("primary_role"))
    position = role_games.withColumn("rn", F.row_number().over(by_games)).filter("rn = 1") \
        .select("player_name", F.col("primary_role").alias("position"))
    by_season = Window.partitionBy("player_name").orderBy(
        season_number(F.col("season")).desc_nulls_last(), F.col("country").asc_nulls_last())
    country = players.select("player_name", "season", "country") \
        .join(position.select("player_name"), "player_name", "left_semi") \
        .withColumn("rn", F.row_number().over(by_season)).filter("rn = 1") \
        .select("player_name", "country")
    return position.join(country, "player_name", "left").select(
        C.surrogate_key("player_name").alias("player_key"), "player_name", "country", "position")


# -- team draft tendencies --------------------------------------------------

def _draft_events(picks: DataFrame, bans: DataFrame) -> DataFrame:
    """Picks and bans as one table, so one aggregate counts both."""
    p = picks.select("game_url", "team", "champion", F.lit(1).alias("is_pick"),
                     F.col("win").cast("int").alias("win"))
    b = bans.select("game_url", "team", "champion", F.lit(0).alias("is_pick"),
                    F.lit(0).alias("win"))
    return p.unionByName(b)


def draft_events(games: DataFrame) -> DataFrame:
    """Picks and bans of every team-game in one pass over the games table.

    Equal to the union of ``draft_picks`` and ``draft_bans`` tagged with
    ``is_pick``, but the games are read and exploded once.
    """
    empty = F.array().cast("array<string>")

    def tagged(column, flag):
        return F.transform(F.coalesce(F.col(column), empty),
                           lambda x: F.struct(F.lit(flag).alias("is_pick"), x.alias("item")))

    rows = games.select("game_url", "team", "result",
                        F.explode(F.concat(tagged("picks", 1), tagged("bans", 0))).alias("e"))
    champion = _trim_ws(F.col("e.item"))
    win = F.when((F.col("e.is_pick") == 1) & (F.col("result") == "WIN"), 1).otherwise(0)
    return rows.filter(F.col("e.item").isNotNull() & ~champion.isin(*DRAFT_PLACEHOLDERS)) \
        .select("game_url", "team", champion.alias("champion"),
                F.col("e.is_pick").alias("is_pick"), win.alias("win"))


def team_draft_tendencies(enriched: DataFrame, picks: DataFrame, bans: DataFrame,
                          seasons=DEFAULT_SEASONS) -> DataFrame:
    """Per team and champion in ``seasons``: own picks and bans and their rates.

    ``enriched`` may be ``player_games_enriched`` or ``game_contexts``.
    """
    return team_draft_tendencies_from_events(enriched, _draft_events(picks, bans), seasons)


def team_draft_tendencies_from_events(enriched: DataFrame, events: DataFrame,
                                      seasons=DEFAULT_SEASONS) -> DataFrame:
    """``team_draft_tendencies`` over ``draft_events`` rows."""
    ctx = enriched.filter(F.col("season").isin(*seasons)) \
        .select("game_url", "team", "season").distinct()
    totals = ctx.select("team", "game_url").distinct().groupBy("team") \
        .agg(F.count(F.lit(1)).alias("total_games"))
    counts = large_join(events, ctx, ["game_url", "team"]) \
        .groupBy("team", "champion").agg(
            F.sum("is_pick").cast("long").alias("times_picked"),
            F.sum(1 - F.col("is_pick")).cast("long").alias("times_banned"),
            F.sum("win").cast("long").alias("wins"))
    out = counts.join(totals, "team")
    return out.select(
        "team", "champion", "times_picked", "times_banned",
        F.when(F.col("times_picked") == 0, F.lit(0.0))
         .otherwise(C.half_up("wins", "times_picked", 3)).alias("pick_win_rate"),
        "total_games",
        C.half_up("times_picked", "total_games", 3).alias("pick_rate"),
        C.half_up("times_banned", "total_games", 3).alias("ban_rate"))


# -- champion meta ----------------------------------------------------------

CONTEXT = ("season", "region", "patch")


def champion_meta(games: DataFrame, enriched: DataFrame, picks: DataFrame,
                  bans: DataFrame) -> DataFrame:
    """Per champion and (season, region, patch): picks, bans and their rates.

    A game's contexts are the distinct (season, region, patch) of its player
    lines, or one all-NULL context; NULL is an ordinary value.  ``enriched``
    may be ``player_games_enriched`` or ``game_contexts``.
    """
    return champion_meta_from_events(games, enriched, _draft_events(picks, bans))


def champion_meta_from_events(games: DataFrame, enriched: DataFrame, events: DataFrame) -> DataFrame:
    """``champion_meta`` over ``draft_events`` rows."""
    ctx = enriched.select("game_url", *CONTEXT).distinct()
    game_ctx = large_join(games.select("game_url").distinct(), ctx, "game_url", "left")
    return draft_rates(events, game_ctx, CONTEXT).drop("total_games")


def draft_rates(events: DataFrame, game_ctx: DataFrame, context: tuple[str, ...]) -> DataFrame:
    """Picks, bans and their rates per champion and ``context`` of the games in ``game_ctx``.

    ``game_ctx`` has one row per game and context; NULL is an ordinary value.
    """
    totals = game_ctx.groupBy(*context).agg(F.count(F.lit(1)).alias("total"))
    counts = large_join(events, game_ctx, "game_url") \
        .groupBy("champion", *context).agg(
            F.sum("is_pick").cast("long").alias("games_picked"),
            F.sum(1 - F.col("is_pick")).cast("long").alias("games_banned"),
            F.sum("win").cast("long").alias("wins"))
    return rates_of(counts, totals, context)


def rates_of(counts: DataFrame, totals: DataFrame, context: tuple[str, ...]) -> DataFrame:
    """Rates of the picks, bans and wins in ``counts`` over the ``total`` games of each context."""
    t = totals.select(*[F.col(c).alias(f"t_{c}") for c in context], "total")
    cond = [F.col(c).eqNullSafe(F.col(f"t_{c}")) for c in context]
    out = counts.join(t, cond, "left")
    return out.select(
        "champion", *context, F.col("total").alias("total_games"), "games_picked", "games_banned",
        C.half_up("games_picked", "total", 3).alias("pick_rate"),
        C.half_up("games_banned", "total", 3).alias("ban_rate"),
        C.half_up(F.col("games_picked") + F.col("games_banned"), "total", 3).alias("presence_rate"),
        F.when(F.col("games_picked") > 0, C.half_up("wins", "games_picked", 3)).alias("win_rate"))


# -- bans against a player's position ---------------------------------------

def role_pairs(champ_roles: DataFrame) -> DataFrame:
    """(champion, role) for each champion's primary and secondary role, once each."""
    roles = F.array_distinct(F.filter(F.array("primary_role", "secondary_role"),
                                      lambda r: r.isNotNull()))
    return champ_roles.select(F.col("champion_name").alias("banned_champion"),
                              F.explode(roles).alias("role"))


def player_bans_against(enriched: DataFrame, dim: DataFrame, bans: DataFrame,
                        champ_roles: DataFrame) -> DataFrame:
    """How often opponents banned champions of each player's position.

    Per player, banned champion, season and region; the share is within the
    player's season across regions.
    """
    games = enriched.select("player_name", "team", "game_url", "season", "region") \
        .join(dim.select("player_name", F.col("position").alias("role")), "player_name").distinct()
    opp = bans.select("game_url", F.col("team").alias("ban_team"), F.col("champion").alias("banned_champion")) \
        .join(role_pairs(champ_roles), "banned_champion")
    pairs = large_join(games, opp, ["game_url", "role"]).filter(F.col("team") != F.col("ban_team"))
    counts = pairs.groupBy("player_name", "banned_champion", "season", "region") \
        .agg(F.count(F.lit(1)).alias("times_banned"))
    season_total = F.sum("times_banned").over(Window.partitionBy("player_name", "season"))
    return counts.select("player_name", "banned_champion", "season", "region", "times_banned",
                         C.half_up(F.col("times_banned"), season_total, 3).alias("pct_of_bans"))


# -- game marts -------------------------------------------------------------

GAME_COLUMNS = ("team", "result", "kills", "towers", "dragons", "barons", "gold",
                "first_blood", "first_tower", "dragon_types", "bans", "picks")
MATCH_CONTEXT = ("tournament", "match_name", "patch", "date", "team1", "team2")


def game_stats(games: DataFrame, matches: DataFrame) -> DataFrame:
    """Every team-game row with the context of each match listing the game."""
    listed = _listed_games(matches, *MATCH_CONTEXT)
    return large_join(games, listed, "game_url", "left").select("game_url", *MATCH_CONTEXT, *GAME_COLUMNS)


def game_stats_by_match_id(games: DataFrame, matches: DataFrame) -> DataFrame:
    """Team-game rows linked to matches by the numeric id in both URLs.

    A match URL carries only its first game's id, so later games of a series
    get NULL context; URLs without an id never match.
    """
    m = matches.select(C.game_id("match_url").alias("match_id"), *MATCH_CONTEXT) \
        .filter(F.col("match_id").isNotNull())
    g = games.withColumn("game_id", C.game_id("game_url"))
    return large_join(g, m, F.col("game_id") == F.col("match_id"), "left") \
        .select("game_url", *MATCH_CONTEXT, *GAME_COLUMNS)


# -- player, match and season marts -----------------------------------------

def player_game_stats(player_games: DataFrame) -> DataFrame:
    """Player lines without their team, plus the KDA ratio rounded to 2 places."""
    k, d, a = F.col("kills"), F.col("deaths"), F.col("assists")
    kda = F.when(k.isNotNull() & d.isNotNull() & a.isNotNull(),
                 F.when(d == 0, (k + a).cast("double")).otherwise(C.half_up(k + a, d, 2)))
    return player_games.select("game_url", "game_number", "player_name", "team_side", "champion",
                               "kills", "deaths", "assists", "cs", kda.alias("kda_calc"))


def match_results(matches: DataFrame) -> DataFrame:
    """Decided matches: typed matches with a winner."""
    return matches.filter(F.col("winner").isNotNull()).select(
        "match_name", "tournament", "team1", "team2", "winner", "loser", "score",
        "match_type", "patch", "date", "bo")


PLAYER_SEASON_COLUMNS = (
    "player_name", "country", "season", "split", "games", "winrate", "kda", "avg_kills",
    "avg_deaths", "avg_assists", "csm", "gpm", "kp", "dmg_pct", "gold_pct", "dpm", "gd15",
    "csd15", "xpd15", "fb_pct", "penta_kills", "solo_kills")


def player_season_stats(players: DataFrame, min_games: int = 10) -> DataFrame:
    """Per-season player statistics of players with at least ``min_games`` games."""
    return players.filter(F.col("games") >= min_games).select(*PLAYER_SEASON_COLUMNS)


def team_season_stats(teams: DataFrame, min_games: int = 5) -> DataFrame:
    """Per-season team statistics of teams with at least ``min_games`` games.

    The ``ALL`` split repeats the other splits' games; ``kda`` is kills over deaths.
    """
    return teams.filter(F.col("games") >= min_games).drop("extras")


# -- champion roles ---------------------------------------------------------

def champion_roles(role_picks: DataFrame, min_secondary: int = 5) -> DataFrame:
    """Primary and secondary role per champion from summed picks per role.

    The most-picked role is primary; the runner-up is secondary only with at
    least ``min_secondary`` picks, else empty text.  Ties follow TOP, JUNGLE,
    MID, ADC, SUPPORT.
    """
    sums = role_picks.groupBy("champion", "role").agg(F.sum("picks").alias("picks"))
    w = Window.partitionBy("champion").orderBy(
        F.col("picks").desc(), _role_rank(F.col("role")), F.col("role").asc_nulls_last())
    ranked = sums.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    return ranked.groupBy("champion").agg(
        F.max(F.when(F.col("rn") == 1, F.col("role"))).alias("primary_role"),
        F.coalesce(F.max(F.when((F.col("rn") == 2) & (F.col("picks") >= min_secondary),
                                F.col("role"))), F.lit("")).alias("secondary_role")) \
        .select(F.col("champion").alias("champion_name"), "primary_role", "secondary_role")

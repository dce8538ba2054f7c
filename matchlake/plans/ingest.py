"""Ingest: stored pages to raw tables, incrementally, with a failure ledger.

The functions here build DataFrames only; ``jobs`` writes them.  Work lists
are DataFrames too: which games are pending, which tournaments failed, which
statistics pages to load.  Nothing is collected to the driver; set
differences are anti joins and the choice of a fetch is a partial aggregate
over ids and times (see ``sources.pages``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, IntegerType,
                               LongType, MapType, ShortType)

from matchlake.functions import columns as C
from matchlake.operators import extract as X
from matchlake.plans import loads as L
from matchlake.sources.pages import chosen_fetch, chosen_pages, successful
from matchlake.session import large_join, spread
from matchlake.sources.tables import LEDGER_SCHEMA

# Raw column lists, in table order.  ``extras`` ends every list but champion roles.
RAW_COLUMNS = {
    "tournaments": ("trname", "region", "nbgames", "avgtime", "firstgame", "lastgame", "season"),
    "players": ("name", "link", "country") + X.PLAYER_STAT_FIELDS + ("season", "split"),
    "teams": tuple(raw for _, raw in X.TEAM_LABELS) + ("split",),
    "matches": ("match_name", "tournament", "match_url", "team1", "team2", "winner", "loser",
                "score", "match_type", "patch", "date", "BO", "game_urls"),
    "games": ("team", "result", "kills", "towers", "dragons", "barons", "gold", "first_blood",
              "first_tower", "dragon_types", "bans", "picks", "game_url"),
    "player_games": ("game_url", "game_number", "player_name", "team", "team_side", "champion",
                     "kills", "deaths", "assists", "cs"),
}

SCRAPE_MATCHES = "scrape_matches"


# -- raw landing ------------------------------------------------------------

def as_text(c: Column, dtype) -> Column:
    """A value as the raw layer stores it: NULL as ``""``, booleans as
    ``True``/``False``, lists as Python list text, maps as JSON."""
    if isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, ArrayType):
        text = C.list_text(c.cast("array<string>"))
    elif isinstance(dtype, MapType):
        text = F.when(F.size(c) > 0, F.to_json(c))
    elif isinstance(dtype, (IntegerType, LongType, ShortType, DoubleType, FloatType)):
        text = c.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def land_raw(df: DataFrame, known_cols, extras: bool = True) -> DataFrame:
    """Extracted records to all-string raw rows.

    Known fields become text and absent ones ``""``.  Every other column, and
    the entries of an ``extras`` map column if the records carry one, are
    gathered into ``extras`` as JSON object text, ``""`` when there are none.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [as_text(F.col(k), types[k]).alias(k) if k in types else F.lit("").alias(k)
            for k in known_cols]
    if not extras:
        return df.select(*cols)
    unknown = [n for n in df.columns if n not in known_cols and n not in ("extras", "page_id")]
    pieces = []
    if unknown:
        pieces.append(F.create_map(*[x for n in unknown
                                     for x in (F.lit(n), as_text(F.col(n), types[n]))]))
    if "extras" in types and isinstance(types["extras"], MapType):
        pieces.append(F.coalesce(F.col("extras"), F.create_map().cast("map<string,string>")))
    if pieces:
        merged = pieces[0] if len(pieces) == 1 else F.map_concat(*pieces)
        text = F.when(F.size(merged) > 0, F.to_json(merged)).otherwise(F.lit(""))
    else:
        text = F.lit("")
    return df.select(*cols, text.alias("extras"))


# -- worklists ---------------------------------------------------------------

def listed_game_urls(raw_matches: DataFrame) -> DataFrame:
    """Distinct items of every parsable ``game_urls`` list; unparsable lists are skipped."""
    items = raw_matches.select(F.explode(C.parse_list("game_urls")).alias("game_url"))
    return spread(items.filter(F.col("game_url").isNotNull()), "game_url").distinct()


def pending_games(raw_matches: DataFrame, landed: DataFrame) -> DataFrame:
    """Game URLs listed by matches and without rows in ``landed``, the team-game or player rows."""
    return large_join(listed_game_urls(raw_matches), spread(landed.select("game_url"), "game_url"), "game_url", "left_anti")


def tournament_worklist(tournaments: DataFrame, base_url: str = X.SITE) -> DataFrame:
    """Distinct tournament names with the percent-encoded URL of their match list.

    Letters, digits and ``_ . - ~ /`` stay; every other character becomes its
    UTF-8 bytes as upper-case ``%XX``.
    """
    enc = F.url_encode("tournament_name")
    for a, b in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        enc = F.replace(enc, F.lit(a), F.lit(b))
    prefix = base_url.rstrip("/") + "/tournament/tournament-matchlist/"
    return tournaments.select("tournament_name").distinct().select(
        "tournament_name", F.concat(F.lit(prefix), enc, F.lit("/")).alias("url"))


#: Splits the team lists are loaded for.
TEAM_SPLITS = ("ALL", "Pre-Season", "Winter", "Spring", "Summer")


def _option_arrays(seasons: DataFrame, options: DataFrame) -> DataFrame:
    """One row holding the ordered season, split and role lists.

    The lists are bounded by what one stored page shows; one aggregate over
    their union gathers them, with no join.
    """
    rows = seasons.select(F.lit("season").alias("option"), "position", F.col("season").alias("value")) \
        .unionByName(options.filter(F.col("option") != "season").select("option", "position", "value"))

    def ordered(option):
        picked = F.collect_list(F.when(F.col("option") == option, F.struct("position", "value")))
        return F.transform(F.array_sort(picked), lambda s: s["value"])

    return rows.agg(ordered("season").alias("seasons"), ordered("split").alias("splits"),
                    ordered("role").alias("roles"))


def stats_worklist(pages: DataFrame, base_url: str = X.SITE) -> DataFrame:
    """Statistics pages to load: players per season and split, teams per split
    and season (all but the first three seasons), champions per recent season
    split and role.

    The option lists come from the latest stored season and filter pages and
    are bounded by what one page lists, so they are gathered into arrays and
    multiplied by ``explode``, not by a join.
    """
    seasons_page = chosen_pages(successful(pages, "seasons"), ["kind"], latest=True)
    filters_page = chosen_pages(successful(pages, "filters"), ["kind"], latest=True)
    lists = _option_arrays(X.extract_seasons(seasons_page), X.extract_filter_options(filters_page))
    base = base_url.rstrip("/")

    def url(kind_path):
        return F.concat(F.lit(f"{base}/{kind_path}/season-"), F.col("season"),
                        F.lit("/split-"), F.col("split"), F.lit("/tournament-ALL/"))

    players = lists.select(F.explode("seasons").alias("season"), "splits") \
        .select("season", F.explode("splits").alias("split")) \
        .select(F.lit("players").alias("kind"), "season", "split",
                F.lit(None).cast("string").alias("role"), url("players/list").alias("url"))
    teams = lists.select(F.explode(F.array(*[F.lit(s) for s in TEAM_SPLITS])).alias("split"),
                         F.filter("seasons", lambda _, i: i >= 3).alias("later")) \
        .select("split", F.explode("later").alias("season")) \
        .select(F.lit("teams").alias("kind"), "season", "split",
                F.lit(None).cast("string").alias("role"), url("teams/list").alias("url"))
    pairs = lists.select(F.posexplode("splits").alias("split_pos", "split"), "seasons", "roles") \
        .filter(F.col("split") != "ALL") \
        .select("split_pos", "split", "roles", F.explode("seasons").alias("season"))
    num = F.regexp_extract("season", r"([0-9]+)", 1).try_cast("int")
    recent = pairs.orderBy(num.desc_nulls_last(), F.col("split_pos").desc()).limit(3)
    champions = recent.select("season", "split", F.explode("roles").alias("role")) \
        .select(F.lit("champions").alias("kind"), "season", "split", "role",
                url("champion/list").alias("url"))
    return players.unionByName(teams).unionByName(champions)


# -- the failure ledger -----------------------------------------------------

def _run_time() -> Column:
    return F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")


def matchlist_fetches(pages: DataFrame, latest: bool = False) -> DataFrame:
    """Earliest (or latest) match-list fetch per tournament, with its outcome."""
    ml = pages.filter(F.col("kind") == "matchlist")
    return chosen_fetch(ml, [F.col("params")["tournament"]], latest=latest,
                        only_successful=False).withColumnRenamed("k0", "tournament")


def dead_letters(pages: DataFrame, tournaments: DataFrame, pipeline: str = SCRAPE_MATCHES) -> DataFrame:
    """Ledger entries for worklist tournaments whose first match-list fetch
    failed, or that were never fetched; each not yet retried."""
    names = tournaments.select(F.col("tournament_name").alias("tournament")).distinct()
    first = matchlist_fetches(pages)
    failed = names.join(first, "tournament", "left").filter(~F.coalesce("ok", F.lit(False)))
    return failed.select(F.lit(pipeline).alias("pipeline_name"),
                         F.col("tournament").alias("identifier"),
                         _run_time().alias("timestamp"), F.lit(False).alias("retried"))


def _landed_matches(rows: DataFrame, links: DataFrame, tournament: Column) -> DataFrame:
    empty = F.array().cast("array<string>")
    df = rows.join(links, "match_url", "left").select(
        "match_name", tournament.alias("tournament"), "match_url", "team1", "team2",
        "winner", "loser", "score", "match_type", "patch", "date", F.col("bo").alias("BO"),
        F.coalesce("game_urls", empty).alias("game_urls"))
    return land_raw(df, RAW_COLUMNS["matches"])


def scrape_matches(pages: DataFrame, tournaments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw match rows of every worklist tournament, and the ledger entries of
    those whose first match-list fetch failed.

    Each tournament uses its earliest match-list fetch; a page without a
    match table is a success with no rows.
    """
    names = tournaments.select(F.col("tournament_name").alias("tournament")).distinct()
    first = matchlist_fetches(pages).join(names, "tournament", "left_semi").filter("ok")
    lists = pages.join(first.select("page_id", F.col("tournament").alias("work_name")),
                       "page_id", "left_semi")
    rows = X.match_rows(lists)
    links = X.latest_game_links(pages)
    return _landed_matches(rows, links, F.col("tournament")), dead_letters(pages, tournaments)


def replay_failed(ledger: DataFrame, pages: DataFrame, pipeline: str = SCRAPE_MATCHES):
    """Replay un-retried failures once.

    Returns ``(recovered raw match rows, retried marks)``.  The recovery of a
    tournament is its earliest successful match-list fetch after its latest
    un-retried ledger entry.  Every taken entry is marked retried, recovered
    or not; marks are appended to the ledger, which stays append-only.
    """
    taken = ledger.filter((F.col("pipeline_name") == pipeline) & ~F.col("retried"))
    since = taken.groupBy(F.col("identifier").alias("tournament")) \
        .agg(F.max("timestamp").alias("since"))
    ml = successful(pages, "matchlist").withColumn("tournament", F.col("params")["tournament"]) \
        .join(since, "tournament").filter(F.col("fetched_at") > F.col("since"))
    recovery = chosen_fetch(ml, ["tournament"], latest=False).select("page_id")
    lists = pages.join(recovery, "page_id", "left_semi")
    rows = X.match_rows(lists)
    recovered = _landed_matches(rows, X.latest_game_links(pages), F.col("tournament"))
    marks = taken.select("pipeline_name", "identifier", "timestamp",
                         F.lit(True).alias("retried"))
    return recovered, marks.select(*LEDGER_SCHEMA.fieldNames())


# -- incremental game ingest ------------------------------------------------

def latest_game_pages(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """The latest successful game page of each URL in ``urls``.

    ``urls`` is usually small against the page store; the semi joins let the
    planner broadcast it once its size is measured.
    """
    games = successful(pages, "game").join(urls.select(F.col("game_url").alias("url")),
                                           "url", "left_semi")
    return chosen_pages(games, ["url"], latest=True)


def team_rows_raw(game_pages: DataFrame) -> DataFrame:
    return land_raw(X.team_game_rows(game_pages).drop("page_id"), RAW_COLUMNS["games"])


def player_rows_raw(game_pages: DataFrame) -> DataFrame:
    rows = X.player_game_rows(game_pages).drop("page_id", "line")
    return land_raw(rows, RAW_COLUMNS["player_games"])


def new_game_rows(pages: DataFrame, raw_matches: DataFrame, raw_games: DataFrame,
                  raw_player_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Team and player rows of listed games not yet landed, judged per target.

    A game with team rows but no player rows (a load stopped between its two
    appends) gets its player rows now.
    """
    team_pending = pending_games(raw_matches, raw_games)
    player_pending = pending_games(raw_matches, raw_player_games)
    teams = team_rows_raw(latest_game_pages(pages, team_pending))
    players = player_rows_raw(latest_game_pages(pages, player_pending))
    return teams, players


def interrupted_player_rows(pages: DataFrame, raw_matches: DataFrame, raw_games: DataFrame,
                            raw_player_games: DataFrame) -> DataFrame:
    """Player rows of listed games that have team rows but no player rows."""
    without_lines = pending_games(raw_matches, raw_player_games)
    affected = large_join(without_lines, spread(raw_games.select("game_url"), "game_url"), "game_url", "left_semi")
    return player_rows_raw(latest_game_pages(pages, affected))


# -- statistics pages ------------------------------------------------------------

def scrape_tournaments(pages: DataFrame) -> DataFrame:
    """Raw tournaments from the latest successful list page of each season."""
    latest = chosen_pages(successful(pages, "tournaments"), [F.col("params")["season"]], latest=True)
    rows = X.extract_tournaments(latest).drop("page_id", "position")
    return land_raw(rows, RAW_COLUMNS["tournaments"])


def scrape_players(pages: DataFrame) -> DataFrame:
    """Raw player statistics from the latest successful page of each season and split."""
    latest = chosen_pages(successful(pages, "players"),
                          [F.col("params")["season"], F.col("params")["split"]], latest=True)
    rows = X.extract_player_stats(latest).drop("page_id", "row_number")
    return land_raw(rows, RAW_COLUMNS["players"])


def latest_player_stats(pages: DataFrame) -> DataFrame:
    """Player statistics as ``load_players`` types them, each key from the latest page that has it."""
    times = successful(pages, "players").select("page_id", "fetched_at")
    rows = X.extract_player_stats(pages).withColumn("extras", F.lit("")).withColumn("player_id", C.url_id("link")) \
        .join(times, "page_id")
    keys = ["name", "player_id", "season", "split"]
    newest = F.max_by(F.struct(*RAW_COLUMNS["players"], "extras"), F.struct("fetched_at", "page_id", "row_number"))
    return L.load_players(rows.groupBy(*keys).agg(newest.alias("row")).select("row.*"))


def scrape_teams(pages: DataFrame) -> DataFrame:
    """Raw team statistics; unknown labels are kept as JSON text nested under
    the ``extras`` key of the extras JSON, as the raw teams table stores them."""
    latest = chosen_pages(successful(pages, "teams"),
                          [F.col("params")["season"], F.col("params")["split"]], latest=True)
    rows = X.extract_team_stats(latest)
    inner = F.when(F.size("extras") > 0, F.to_json("extras")).otherwise(F.lit(""))
    nested = F.to_json(F.create_map(F.lit("extras"), inner))
    return _teams_landed(rows, nested)


def _teams_landed(rows: DataFrame, nested: Column) -> DataFrame:
    types = {f.name: f.dataType for f in rows.schema.fields}
    cols = [as_text(F.col(k), types[k]).alias(k) for k in RAW_COLUMNS["teams"]]
    return rows.select(*cols, nested.alias("extras"))


def role_picks(pages: DataFrame) -> DataFrame:
    """Role pick rows of the latest successful champion page per season, split and role."""
    keys = [F.col("params")["season"], F.col("params")["split"], F.col("params")["role"]]
    latest = chosen_pages(successful(pages, "champions"), keys, latest=True)
    return X.extract_role_picks(latest)

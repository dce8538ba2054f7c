"""Extraction: stored pages to rows, one function per page kind.

Each function takes the stored pages table (``page_id, url, kind, params,
status, body, fetched_at``), keeps the successful fetches of its kind, runs
the HTML walk in ``mapInArrow`` on ``(page_id, body, url, params)``, and
finishes the job with Spark expressions: positions, URL rewriting, winners,
series length, K/D/A parsing.  ``mapInArrow`` is a narrow map that carries
each page's url and params through, so extraction never shuffles page bodies
and needs no join back to the page table.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType)

from matchlake.functions import columns as C
from matchlake.operators import html_walk
from matchlake.sources.pages import chosen_pages, successful

# Executors receive the walk by value, so they need not have this package
# installed: only the standard library and pyarrow run there.
cloudpickle.register_pickle_by_value(html_walk)

#: Host of the statistics site; relative links are rebased onto it.
SITE = "https://matchstats.example"

_S, _I = StringType(), IntegerType()


def _schema(*fields) -> StructType:
    return StructType([StructField("page_id", LongType())] +
                      [StructField(n, t) for n, t in fields] +
                      [StructField("url", _S), StructField("params", MapType(_S, _S))])


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


#: Rows of an HTML table with the links of their first cell.
_ROWS = ArrayType(_struct(("cells", ArrayType(_S)), ("links", ArrayType(_struct(("href", _S), ("title", _S), ("text", _S))))))

WALK_SCHEMAS = {
    "seasons": _schema(("idx", _I), ("onclick", _S)),
    "filters": _schema(("table_no", _I), ("idx", _I), ("href", _S), ("role_val", _S)),
    "player_list": _schema(("row_number", _I), ("n_cells", _I), ("cells", ArrayType(_S)),
                           ("link", _S), ("country", _S)),
    "team_list": _schema(("row_number", _I), ("labels", ArrayType(_S)), ("cells", ArrayType(_S))),
    "match_list": _schema(("row_number", _I), ("n_cells", _I), ("cells", ArrayType(_S)),
                          ("classes", ArrayType(_S)), ("link_href", _S), ("link_text", _S)),
    "match_page": _schema(("hrefs", ArrayType(_S)),),
    "game": _schema(
        ("teams", ArrayType(_struct(
            ("team", _S), ("header_rest", _S), ("stats", ArrayType(_struct(("alt", _S), ("token", _S)))),
            ("dragon_types", ArrayType(_S)), ("light_alts", ArrayType(_S)), ("Bans", ArrayType(_S)), ("Picks", ArrayType(_S))))),
        ("blue", _S), ("red", _S), ("tables", ArrayType(_ROWS)), ("game_label", _S)),
    "champion_list": _schema(("labels", ArrayType(_S)), ("rows", _ROWS)),
}


def walk(pages: DataFrame, walker: str, *fields: str) -> DataFrame:
    """Run one HTML walker over ``pages``; rows carry ``page_id``, and only ``fields`` of the rest if any are named."""
    schema = WALK_SCHEMAS[walker]
    if fields:
        schema = StructType([f for f in schema if f.name in ("page_id", *fields, "url", "params")])
    fn = html_walk.arrow_batches(walker, to_arrow_schema(schema))
    return pages.select("page_id", "body", "url", "params").mapInArrow(fn, schema)


def _counted(pages: DataFrame, kind: str) -> DataFrame:
    return successful(pages, kind)


# -- season selector --------------------------------------------------------

def extract_seasons(pages: DataFrame) -> DataFrame:
    """Season list in page order: the first double-quoted token of each season link's onclick."""
    rows = walk(_counted(pages, "seasons"), "seasons")
    season = F.regexp_extract("onclick", r'^[^"]*"([^"]*)"', 1)
    rows = rows.select("page_id", "idx", season.alias("season")).filter(F.col("season") != "")
    w = Window.partitionBy("page_id").orderBy("idx")
    return rows.select("page_id", F.row_number().over(w).cast("int").alias("position"), "season")


# -- filter options ---------------------------------------------------------

def extract_filter_options(pages: DataFrame) -> DataFrame:
    """Season, split and role options of the first three filter tables."""
    rows = walk(_counted(pages, "filters"), "filters")
    value = (F.when(F.col("table_no") == 1, F.regexp_extract(F.coalesce("href", F.lit("")), r"season-(S\d+)", 1))
             .when(F.col("table_no") == 2, F.regexp_extract(F.coalesce("href", F.lit("")), r"split-([A-Za-z\-]+)", 1))
             .otherwise(F.when(F.col("role_val") != "ALL", F.col("role_val"))))
    option = F.element_at(F.array(F.lit("season"), F.lit("split"), F.lit("role")), F.col("table_no"))
    rows = rows.select("page_id", "idx", "table_no", option.alias("option"), value.alias("value")) \
        .filter(F.col("value").isNotNull() & (F.col("value") != ""))
    w = Window.partitionBy("page_id", "option").orderBy("idx")
    return rows.select("page_id", "option", F.row_number().over(w).cast("int").alias("position"), "value")


# -- tournament lists -------------------------------------------------------

TOURNAMENT_FIELDS = ("trname", "region", "nbgames", "avgtime", "firstgame", "lastgame")


def extract_tournaments(pages: DataFrame) -> DataFrame:
    """One raw tournament record per object of each per-season JSON list."""
    p = _counted(pages, "tournaments")
    objects = F.from_json("body", "array<map<string,string>>", {"mode": "PERMISSIVE"})
    rows = p.select("page_id", F.col("params")["season"].alias("season"),
                    F.posexplode(objects).alias("pos", "obj")) \
        .filter(F.col("obj").isNotNull())
    known = F.array(*[F.lit(k) for k in TOURNAMENT_FIELDS])
    return rows.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "season",
        *[F.col("obj")[k].alias(k) for k in TOURNAMENT_FIELDS],
        F.map_filter("obj", lambda k, v: ~F.array_contains(known, k)).alias("extras"))


# -- player lists -----------------------------------------------------------

PLAYER_STAT_FIELDS = (
    "games", "winrate", "kda", "avg_kills", "avg_deaths", "avg_assists", "csm", "gpm", "kp",
    "dmg_pct", "gold_pct", "v_pct", "dpm", "vspm", "wpm", "wcpm", "vwpm", "gd15", "csd15",
    "xpd15", "fb_pct", "fb_victim_pct", "penta_kills", "solo_kills")


def extract_player_stats(pages: DataFrame) -> DataFrame:
    """Positional player statistics rows of each player list page."""
    p = _counted(pages, "players")
    rows = walk(p, "player_list").filter((F.col("row_number") > 1) & (F.col("n_cells") >= 26))
    return rows.select(
        "page_id", "row_number", F.get("cells", 0).alias("name"), "link", "country",
        *[F.get("cells", i + 2).alias(n) for i, n in enumerate(PLAYER_STAT_FIELDS)],
        F.col("params")["season"].alias("season"), F.col("params")["split"].alias("split"))


# -- team lists -------------------------------------------------------------

#: Team table header labels and the raw column each fills, in column order.
TEAM_LABELS = (
    ("Name", "name"), ("Season", "season"), ("Region", "region"), ("Games", "games"),
    ("Win rate", "winrate"), ("K:D", "kd"), ("GPM", "gpm"), ("GDM", "gdm"),
    ("Game duration", "gameDuration"), ("FP%", "first_pick_pct"), ("Blue%", "blue_side_pct"),
    ("Kills / game", "killsPerGame"), ("Deaths / game", "deathsPerGame"),
    ("Towers killed", "towersKilled"), ("Towers lost", "towersLost"), ("FB%", "FBpercent"),
    ("FT%", "FTpercent"), ("DRAPG", "dragsPerGame"), ("DRA%", "dragPercent"),
    ("VGPG", "vgPerGame"), ("HER%", "heraldPercent"), ("DRA@15", "avgDrags15"),
    ("TD@15", "TDat15"), ("GD@15", "GDat15"), ("PPG", "platesPerGame"),
    ("NASHPG", "baronPergame"), ("NASH%", "baronPercent"), ("CSM", "cspm"), ("DPM", "dpm"),
    ("WPM", "wpm"), ("VWPM", "visionWardsPM"), ("WCPM", "wardsClearedPM"),
)


def extract_team_stats(pages: DataFrame) -> DataFrame:
    """Header-driven team statistics rows; unknown labels go to ``extras``."""
    p = _counted(pages, "teams")
    rows = walk(p, "team_list").filter((F.col("row_number") > 1) & (F.size("cells") >= 2))
    n = F.least(F.size("labels"), F.size("cells"))
    entries = F.arrays_zip(F.slice("labels", 1, n).alias("k"), F.slice("cells", 1, n).alias("v"))
    rows = rows.withColumn("e", entries)
    # A label repeated keeps its last cell: drop entries whose label recurs later.
    last = F.filter("e", lambda x, i: ~F.exists(F.slice(F.col("e"), i + 2, F.size("e") + 1),
                                                  lambda y: y["k"] == x["k"]))
    rows = rows.withColumn("m", F.map_from_entries(last))
    rows = rows.filter(F.col("m")["Name"].isNotNull() & (F.col("m")["Name"] != ""))
    known = F.array(*[F.lit(label) for label, _ in TEAM_LABELS])
    cols = []
    for label, name in TEAM_LABELS:
        if name == "season":
            cols.append(F.coalesce(F.col("m")["Season"], F.col("params")["season"]).alias("season"))
        else:
            cols.append(F.col("m")[label].alias(name))
    return rows.select(
        "page_id", "row_number", *cols, F.col("params")["split"].alias("split"),
        F.map_filter("m", lambda k, v: ~F.array_contains(known, k)).alias("extras"))


# -- match pages ------------------------------------------------------------

def extract_game_links(pages: DataFrame) -> DataFrame:
    """Ordered absolute game URLs of each stored match page's game menu."""
    p = _counted(pages, "match")
    rows = walk(p, "match_page")
    links = F.transform(F.filter("hrefs", lambda h: h.contains("/page-game/") & (h != "")),
                        lambda h: C.canonical_game_url(h, SITE))
    return rows.select("page_id", "url", links.alias("game_urls"))


def latest_game_links(pages: DataFrame) -> DataFrame:
    """Game links of the latest successful stored page of each match URL."""
    latest = chosen_pages(successful(pages, "match"), ["url"], latest=True)
    return extract_game_links(latest).select(F.col("url").alias("match_url"), "game_urls")


# -- match lists ------------------------------------------------------------

def match_rows(pages: DataFrame) -> DataFrame:
    """Match rows of the given match-list pages, before game links are attached."""
    p = _counted(pages, "matchlist")
    rows = walk(p, "match_list").filter((F.col("n_cells") >= 7) & F.col("link_href").isNotNull())

    def cell(i):
        return F.get("cells", i)

    wl = C.winner_loser(cell(1), cell(3), F.get("classes", 1), F.get("classes", 3))
    return rows.select(
        "page_id", "row_number", F.col("params")["tournament"].alias("tournament"),
        F.col("link_text").alias("match_name"),
        C.canonical_match_url("link_href", SITE).alias("match_url"),
        cell(1).alias("team1"), cell(3).alias("team2"),
        wl["winner"].alias("winner"), wl["loser"].alias("loser"),
        cell(2).alias("score"), cell(4).alias("match_type"), cell(5).alias("patch"),
        cell(6).alias("date"), C.best_of(cell(2)).alias("bo"))


def extract_matches(pages: DataFrame) -> DataFrame:
    """Match rows of every stored match list, with each match page's game links."""
    rows = match_rows(pages)
    links = latest_game_links(pages)
    empty = F.array().cast("array<string>")
    return rows.join(links, "match_url", "left").select(
        "page_id", "row_number", "tournament", "match_name", "match_url", "team1", "team2",
        "winner", "loser", "score", "match_type", "patch", "date", "bo",
        F.coalesce("game_urls", empty).alias("game_urls"))


# -- game pages: team sides -------------------------------------------------

def _stat(keyword: str, numeric: bool):
    def category(e):
        alt = e["alt"]
        expr = None
        for k in ("Kills", "Towers", "Dragons", "Nashor", "Gold"):
            expr = F.when(alt.contains(k), F.lit(k)) if expr is None else expr.when(alt.contains(k), F.lit(k))
        return expr

    hits = F.filter("stats", lambda e: F.coalesce(category(e) == keyword, F.lit(False)))
    token = F.element_at(F.when(F.size(hits) > 0, hits), -1)["token"]
    if numeric:
        return F.when(token.rlike(r"^[0-9]+\z"), token.try_cast("int"))
    return token


def extract_team_games(pages: DataFrame) -> DataFrame:
    """One row per team side of every stored game page."""
    p = _counted(pages, "game")
    return team_game_rows(p)


def team_game_rows(game_pages: DataFrame) -> DataFrame:
    """Team side rows of the given (successful) game pages."""
    rows = walk(game_pages, "game", "teams").select("page_id", "url", F.explode("teams").alias("t")).select("page_id", "url", "t.*")
    result = F.when(F.coalesce(F.col("header_rest"), F.lit("")).contains("WIN"), "WIN").otherwise("LOSS")
    return rows.select(
        "page_id", F.col("url").alias("game_url"), "team", result.alias("result"),
        _stat("Kills", True).alias("kills"), _stat("Towers", True).alias("towers"),
        _stat("Dragons", True).alias("dragons"), _stat("Nashor", True).alias("barons"),
        _stat("Gold", False).alias("gold"),
        F.exists("light_alts", lambda a: a.contains("Blood")).alias("first_blood"),
        F.exists("light_alts", lambda a: a.contains("Tower")).alias("first_tower"),
        "dragon_types", F.col("Bans").alias("bans"), F.col("Picks").alias("picks"))


# -- game pages: player lines -----------------------------------------------

def extract_player_games(pages: DataFrame) -> DataFrame:
    """One row per player line of every stored game page with both team tables."""
    return player_game_rows(_counted(pages, "game"))


def player_lines(game_pages: DataFrame) -> DataFrame:
    """Texts of the player lines of game pages that have two player tables, blue first."""
    tables = walk(game_pages, "game", "blue", "red", "tables", "game_label").filter(F.size("tables") >= 2) \
        .select("page_id", "url", "game_label", "blue", "red", F.posexplode(F.slice("tables", 1, 2)).alias("red_side", "rows"))
    blue = F.col("red_side") == 0
    lines = tables.select(
        "page_id", "url", "game_label", F.when(blue, "blue").otherwise("red").alias("team_side"),
        F.coalesce(F.when(blue, F.col("blue")).otherwise(F.col("red")), F.lit("")).alias("team"),
        F.posexplode("rows").alias("place", "row")).filter(F.size("row.cells") >= 4)

    def link(kind):
        return F.get(F.filter("row.links", lambda a: a["href"].contains(kind)), 0)

    champion = link("champion-stats")
    return lines.select(
        "page_id", "url", "team_side", (F.col("place") + 1).alias("line"), "team", "game_label",
        F.when(champion.isNotNull(), F.replace(F.coalesce(champion["title"], F.lit("")), F.lit(" stats"), F.lit(""))).alias("champion"),
        link("player-stats")["text"].alias("player_name"), link("player-stats")["href"].alias("player_link"),
        F.element_at("row.cells", -2).alias("kda_text"), F.element_at("row.cells", -1).alias("cs_text"))


def player_game_rows(game_pages: DataFrame) -> DataFrame:
    """Player line rows of the given (successful) game pages."""
    rows = player_lines(game_pages)
    s = C.parse_scoreline("kda_text", "cs_text", "game_label")
    return rows.select(
        "page_id", F.col("url").alias("game_url"), "team_side", "line",
        s["game_number"].alias("game_number"), "player_name", "team", "champion",
        s["kills"].alias("kills"), s["deaths"].alias("deaths"), s["assists"].alias("assists"),
        s["cs"].alias("cs"))


# -- champion lists ---------------------------------------------------------

def extract_role_picks(pages: DataFrame) -> DataFrame:
    """Champion pick counts per role from each role-filtered champion list page."""
    p = _counted(pages, "champions")
    rows = walk(p, "champion_list") \
        .withColumn("column", F.array_position(F.transform("labels", lambda x: x.contains("Pick")), True).cast("int")) \
        .filter("column > 0").select("page_id", "params", "column", F.posexplode("rows").alias("place", "row")) \
        .filter((F.size("row.cells") >= F.col("column")) & (F.size("row.links") > 0))
    picks = F.trim(F.get("row.cells", F.col("column") - 1))
    picks = F.coalesce(F.when(picks.rlike(r"^[+-]?[0-9]+\z"), picks.try_cast("int")), F.lit(0))
    return rows.select("page_id", (F.col("place") + 1).alias("row_number"), F.trim(F.get("row.links", 0)["text"]).alias("champion"),
                       F.col("params")["role"].alias("role"), picks.alias("picks"))


__all__ = [
    "extract_seasons", "extract_filter_options", "extract_tournaments", "extract_player_stats",
    "extract_team_stats", "extract_matches", "extract_game_links", "extract_team_games",
    "extract_player_games", "extract_role_picks", "walk", "SITE",
]

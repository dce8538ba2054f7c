"""Jobs bound to a folder of landed tables: each takes ``(spark, raw_dir)``.

``raw_dir`` holds the stored pages (``fetched_pages``), the raw layer
(``raw_tournaments``, ``raw_matches``, ``raw_games``, ``raw_player_games``,
``raw_players``, ``raw_teams``, ``raw_champ_roles``) and the failure ledger
(``failed_scrapes``), each as ``<name>.parquet``.

Read-only jobs return their result as a lazy DataFrame.  Jobs that write
(loads, scrapes, ingest, the mart build) write into the lake named by the
session (``spark.matchlake.root``, else the warehouse directory), log the run
and return what they wrote, read back from the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import columns as C
from matchlake.operators import extract as X
from matchlake.plans import archive as A
from matchlake.plans import benchmarks as B
from matchlake.plans import champion_counts as N
from matchlake.plans import checks as K
from matchlake.plans import ingest as I
from matchlake.plans import loads as L
from matchlake.plans import models as M
from matchlake.plans import reports as R
from matchlake.plans.changes import row_changes
from matchlake.plans.previews import match_previews as preview_matches
from matchlake.plans.ratings import team_ratings as rate_teams
from matchlake.session import settled
from matchlake.sources.tables import Lake, logged, read_raw


class Raw:
    """Lazy access to the landed tables of one folder, raw and typed."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark, self.dir = spark, raw_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.dir, name)

    @property
    def pages(self) -> DataFrame:
        return self.table("fetched_pages")

    def raw(self, name: str) -> DataFrame:
        return self.table(f"raw_{name}")

    def typed(self, name: str) -> DataFrame:
        return L.LOADS[name](self.raw(name))

    def enriched(self) -> DataFrame:
        return M.player_games_enriched(self.typed("player_games"), self.typed("matches"),
                                       self.typed("tournaments"))

    def contexts(self) -> DataFrame:
        return M.game_contexts(self.typed("player_games"), self.typed("matches"),
                               self.typed("tournaments"))


def _distinct_map(df: DataFrame, col: str, fn, out: str = "output") -> DataFrame:
    """One row per distinct value of ``col`` (NULL included): input and result."""
    return df.select(F.col(col).alias("input")).distinct().select("input", fn(F.col("input")).alias(out))


# -- scalar functions applied to the landed columns ---------------------------------

def clean_int(spark, raw_dir):
    """Strict integer parsing of the players' game counts."""
    return _distinct_map(Raw(spark, raw_dir).raw("players"), "games", C.clean_int)


def clean_float(spark, raw_dir):
    """Strict decimal parsing of the players' KDA column."""
    return _distinct_map(Raw(spark, raw_dir).raw("players"), "kda", C.clean_float)


def parse_percent(spark, raw_dir):
    """Percentage text of the players' win rates as fractions."""
    return _distinct_map(Raw(spark, raw_dir).raw("players"), "winrate", C.parse_percent)


def parse_duration(spark, raw_dir):
    """Team game durations in seconds."""
    return _distinct_map(Raw(spark, raw_dir).raw("teams"), "gameDuration", C.parse_duration)


def parse_gold(spark, raw_dir):
    """Team-game gold text as integer amounts."""
    return _distinct_map(Raw(spark, raw_dir).raw("games"), "gold", C.parse_gold)


def parse_flag(spark, raw_dir):
    """First-blood flag text as three-valued booleans."""
    return _distinct_map(Raw(spark, raw_dir).raw("games"), "first_blood", C.parse_flag)


def parse_date(spark, raw_dir):
    """Tournament first-game dates."""
    return _distinct_map(Raw(spark, raw_dir).raw("tournaments"), "firstgame", C.parse_date)


def url_id(spark, raw_dir):
    """Player ids embedded in player statistics links."""
    return _distinct_map(Raw(spark, raw_dir).raw("players"), "link", C.url_id)


def parse_list(spark, raw_dir):
    """Team-game pick list text as string arrays."""
    return _distinct_map(Raw(spark, raw_dir).raw("games"), "picks", C.parse_list)


def best_of(spark, raw_dir):
    """Series length implied by each match score."""
    return _distinct_map(Raw(spark, raw_dir).raw("matches"), "score", C.best_of)


def parse_score(spark, raw_dir):
    """Both sides' game wins of each match score."""
    s = C.parse_score(F.col("input"))
    return Raw(spark, raw_dir).raw("matches").select(F.col("score").alias("input")).distinct() \
        .select("input", s["score1"].alias("score1"), s["score2"].alias("score2"))


def format_duration(spark, raw_dir):
    """Tournament average game times as m:ss."""
    return _distinct_map(Raw(spark, raw_dir).raw("tournaments"), "avgtime", C.format_duration)


def clean_text(spark, raw_dir):
    """Team names reduced to word characters, dots and white space."""
    return _distinct_map(Raw(spark, raw_dir).raw("teams"), "name", C.clean_text)


def clean_value(spark, raw_dir):
    """Lenient integer cleaning of team game durations."""
    return _distinct_map(Raw(spark, raw_dir).raw("teams"), "gameDuration", C.clean_value_int)


def surrogate_key(spark, raw_dir):
    """Stable key of each distinct player name of the landed player lines."""
    names = Raw(spark, raw_dir).raw("player_games").select("player_name") \
        .filter(F.col("player_name").isNotNull()).distinct()
    return names.select("player_name", C.surrogate_key("player_name").alias("player_key"))


def kda_ratio(spark, raw_dir):
    """KDA ratio of each distinct strict-integer (kills, deaths, assists) triple."""
    pg = Raw(spark, raw_dir).raw("player_games")
    triples = pg.select(*[C.clean_int(c).alias(c) for c in ("kills", "deaths", "assists")]).distinct()
    return triples.select("kills", "deaths", "assists",
                          C.kda_ratio("kills", "deaths", "assists").alias("kda"))


def safe_rate(spark, raw_dir):
    """Each team's win rate after drawing first blood, NULL for teams that never did."""
    first = F.coalesce("first_blood", F.lit(False))
    per_team = Raw(spark, raw_dir).typed("games").groupBy("team").agg(
        F.count_if(first).alias("first_bloods"),
        F.count_if(first & F.col("result").eqNullSafe("WIN")).alias("wins"))
    return per_team.select("team", "first_bloods", "wins",
                           C.safe_rate("wins", "first_bloods", 3).alias("win_rate"))


def winner_loser(spark, raw_dir):
    """Winner and loser of every stored match-list row, from the victory class."""
    return X.match_rows(Raw(spark, raw_dir).pages).select(
        "page_id", "row_number", "team1", "team2", "winner", "loser")


def canonical_url(spark, raw_dir):
    """Canonical absolute URLs of the match links of match lists and the game
    links of match pages."""
    pages = Raw(spark, raw_dir).pages
    lists = X.walk(X.successful(pages, "matchlist"), "match_list") \
        .filter(F.col("link_href").isNotNull()) \
        .select("page_id", F.lit("match").alias("link_kind"), F.col("link_href").alias("href"),
                C.canonical_match_url("link_href", X.SITE).alias("url"))
    menus = X.walk(X.successful(pages, "match"), "match_page") \
        .select("page_id", F.explode("hrefs").alias("href")) \
        .filter(F.col("href").contains("/page-game/")) \
        .select("page_id", F.lit("game").alias("link_kind"), "href",
                C.canonical_game_url("href", X.SITE).alias("url"))
    return lists.unionByName(menus)


def parse_scoreline(spark, raw_dir):
    """K/D/A, cs and game number parsed from every stored player line."""
    rows = X.player_lines(X.successful(Raw(spark, raw_dir).pages, "game"))
    s = C.parse_scoreline("kda_text", "cs_text", "game_label")
    return rows.select("page_id", "team_side", "line", "kda_text", "cs_text", "game_label",
                       s["kills"].alias("kills"), s["deaths"].alias("deaths"),
                       s["assists"].alias("assists"), s["cs"].alias("cs"),
                       s["game_number"].alias("game_number"))


# -- extraction -------------------------------------------------------------------

def extract_seasons(spark, raw_dir):
    return X.extract_seasons(Raw(spark, raw_dir).pages)


def extract_filter_options(spark, raw_dir):
    return X.extract_filter_options(Raw(spark, raw_dir).pages)


def extract_tournaments(spark, raw_dir):
    return X.extract_tournaments(Raw(spark, raw_dir).pages)


def extract_player_stats(spark, raw_dir):
    return X.extract_player_stats(Raw(spark, raw_dir).pages)


def extract_team_stats(spark, raw_dir):
    return X.extract_team_stats(Raw(spark, raw_dir).pages)


def extract_matches(spark, raw_dir):
    return X.extract_matches(Raw(spark, raw_dir).pages)


def extract_game_links(spark, raw_dir):
    return X.extract_game_links(Raw(spark, raw_dir).pages)


def extract_team_games(spark, raw_dir):
    return X.extract_team_games(Raw(spark, raw_dir).pages)


def extract_player_games(spark, raw_dir):
    return X.extract_player_games(Raw(spark, raw_dir).pages)


def extract_role_picks(spark, raw_dir):
    return X.extract_role_picks(Raw(spark, raw_dir).pages)


# -- worklists and ingest (read-only parts) ---------------------------------------

def land_raw(spark, raw_dir):
    """Raw team-game rows landed from every stored game page."""
    return I.team_rows_raw(X.successful(Raw(spark, raw_dir).pages, "game"))


def pending_games(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return I.pending_games(r.raw("matches"), r.raw("games"))


def tournament_worklist(spark, raw_dir):
    return I.tournament_worklist(Raw(spark, raw_dir).typed("tournaments"))


def stats_worklist(spark, raw_dir):
    return I.stats_worklist(Raw(spark, raw_dir).pages)


def champion_roles(spark, raw_dir):
    """Primary and secondary role per champion from all stored champion pages; replaces the raw table."""
    return _scrape(spark, raw_dir, "champ_roles", lambda pages: M.champion_roles(X.extract_role_picks(pages)))


# -- models ------------------------------------------------------------------------

def player_games_enriched(spark, raw_dir):
    return Raw(spark, raw_dir).enriched()


def draft_picks(spark, raw_dir):
    return M.draft_picks(Raw(spark, raw_dir).typed("games"))


def draft_bans(spark, raw_dir):
    return M.draft_bans(Raw(spark, raw_dir).typed("games"))


def current_rosters(spark, raw_dir):
    return M.current_rosters(Raw(spark, raw_dir).enriched())


def player_champion_pools(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return M.player_champion_pools(r.enriched(), r.typed("games"))


def player_champion_stats(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return M.player_champion_stats(r.enriched(), r.typed("games"))


def dim_player(spark, raw_dir):
    r = Raw(spark, raw_dir)
    pools = M.player_champion_pools(r.enriched(), r.typed("games"))
    return M.dim_player(pools, r.typed("champ_roles"), r.typed("players"))


def team_draft_tendencies(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return M.team_draft_tendencies_from_events(r.contexts(), M.draft_events(r.typed("games")))


def champion_meta(spark, raw_dir):
    """Champion pick, ban, presence and win rates per season, region and patch."""
    r = Raw(spark, raw_dir)
    games = r.typed("games")
    return M.champion_meta_from_events(games, r.contexts(), M.draft_events(games))


def player_bans_against(spark, raw_dir):
    r = Raw(spark, raw_dir)
    games, roles = r.typed("games"), r.typed("champ_roles")
    enriched = r.enriched()
    dim = M.dim_player(M.player_champion_pools(enriched, games), roles, r.typed("players"))
    return M.player_bans_against(enriched, dim, M.draft_bans(games), roles)


def game_stats(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return M.game_stats(r.typed("games"), r.typed("matches"))


def game_stats_by_match_id(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return M.game_stats_by_match_id(r.typed("games"), r.typed("matches"))


def player_game_stats(spark, raw_dir):
    return M.player_game_stats(Raw(spark, raw_dir).typed("player_games"))


def match_results(spark, raw_dir):
    return M.match_results(Raw(spark, raw_dir).typed("matches"))


def player_season_stats(spark, raw_dir):
    return M.player_season_stats(Raw(spark, raw_dir).typed("players"))


def team_season_stats(spark, raw_dir):
    return M.team_season_stats(Raw(spark, raw_dir).typed("teams"))


def champion_meta_by_split(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return R.champion_meta_by_split(r.typed("games"), r.raw("matches"), r.typed("tournaments"))


def champion_pairs(spark, raw_dir):
    return R.champion_pairs(Raw(spark, raw_dir).typed("games"))


def player_form(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return R.player_form(r.raw("player_games"), r.raw("matches"), r.raw("games"))


def player_careers(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return R.player_careers(r.pages, r.raw("matches"))


def team_rosters_history(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return R.team_rosters_history(r.typed("player_games"), r.raw("matches"), r.typed("tournaments"))


def tournament_standings(spark, raw_dir):
    return R.tournament_standings(Raw(spark, raw_dir).raw("matches"))


def win_factors(spark, raw_dir):
    return R.win_factors(Raw(spark, raw_dir).typed("games"))


def team_ratings(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return rate_teams(r.typed("games"), r.raw("matches"), r.typed("tournaments"))


def match_previews(spark, raw_dir):
    r = Raw(spark, raw_dir)
    return preview_matches(r.raw("matches"), r.raw("player_games"))


# -- jobs that write into the lake ----------------------------------------------------

def _load(spark, raw_dir, name: str) -> DataFrame:
    lake = Lake(spark)
    typed = Raw(spark, raw_dir).typed(name)
    logged(lake, f"load_{name}", lambda: lake.overwrite(typed, "typed", name))
    return lake.read("typed", name)


def load_tournaments(spark, raw_dir):
    return _load(spark, raw_dir, "tournaments")


def load_players(spark, raw_dir):
    return _load(spark, raw_dir, "players")


def refresh_player_stats(spark, raw_dir):
    """Load the landed player statistics, refresh them from the stored pages, and return what changed."""
    r = Raw(spark, raw_dir)
    lake = Lake(spark)
    logged(lake, "load_players", lambda: lake.overwrite(r.typed("players"), "typed", "players"))
    return refresh_player_stats_into(lake, lambda: r.pages)


def refresh_player_stats_into(lake: Lake, pages) -> DataFrame:
    """Write the typed players table anew from the pages that ``pages()`` gives; returns what changed.

    Readers of the version before keep it, and it stays readable by its number.
    """
    before = max(lake.versions("typed", "players"))
    logged(lake, "refresh_player_stats",
           lambda: lake.overwrite(I.latest_player_stats(pages()), "typed", "players"))
    old, new = (lake.read("typed", "players", version=v) for v in (before, max(lake.versions("typed", "players"))))
    keys = ["player_name", "player_id", "season", "split"]
    return row_changes(old, new, keys, [c for c in old.columns if c not in (*keys, "extras")]).drop("old", "new")


def load_teams(spark, raw_dir):
    return _load(spark, raw_dir, "teams")


def load_matches(spark, raw_dir):
    return _load(spark, raw_dir, "matches")


def load_games(spark, raw_dir):
    return _load(spark, raw_dir, "games")


def load_player_games(spark, raw_dir):
    return _load(spark, raw_dir, "player_games")


def load_champ_roles(spark, raw_dir):
    return _load(spark, raw_dir, "champ_roles")


def _scrape(spark, raw_dir, name: str, build) -> DataFrame:
    lake = Lake(spark)
    logged(lake, f"scrape_{name}", lambda: lake.overwrite(build(Raw(spark, raw_dir).pages), "raw", name))
    return lake.read("raw", name)


def archive_pages(spark, raw_dir):
    """Archive the stored pages for fast extraction; returns what was kept of each kind."""
    return archive_pages_into(Lake(spark), lambda: Raw(spark, raw_dir).pages)


def archive_pages_into(lake: Lake, pages) -> DataFrame:
    """Write the archive of the pages that ``pages()`` gives, and which fetches repeat which page."""
    judged = []

    def run():
        fetched = pages()
        judged.append(settled(A.judge_fetches(fetched)))
        lake.overwrite(judged[0].filter("same_as is not null").select("page_id", "same_as"), "archive", "repeated_fetches")
        return lake.overwrite(A.archived(fetched, judged[0]), "archive", "pages", ("kind",), **A.LAYOUT)

    logged(lake, "archive_pages", run)
    return A.archive_report(judged[0])


def role_benchmarks(spark, raw_dir):
    """Summarise all landed player lines anew, and return the benchmarks of each role."""
    r = Raw(spark, raw_dir)
    return role_benchmarks_into(Lake(spark), lambda: B.role_summaries(
        *map(r.typed, ("player_games", "matches", "tournaments", "champ_roles"))))


def role_benchmarks_into(lake: Lake, summaries, add: bool = False) -> DataFrame:
    """Store the summaries that ``summaries()`` gives; returns the benchmarks over all stored ones.

    With ``add``, stored summaries stay unless the new ones have their season;
    NULL is a season too. So a new season needs no lines of earlier ones.
    """
    def run():
        new = summaries()
        if add and lake.exists("marts", "role_summaries"):
            new = settled(new)
            seasons = new.select(F.col("season").alias("again")).distinct()
            new = new.unionByName(lake.read("marts", "role_summaries").join(
                seasons, F.col("season").eqNullSafe(F.col("again")), "left_anti"))
        return lake.overwrite(new, "marts", "role_summaries")

    logged(lake, "role_benchmarks", run)
    return B.benchmarks(lake.read("marts", "role_summaries"))


def scrape_tournaments(spark, raw_dir):
    return _scrape(spark, raw_dir, "tournaments", I.scrape_tournaments)


def scrape_players(spark, raw_dir):
    return _scrape(spark, raw_dir, "players", I.scrape_players)


def scrape_teams(spark, raw_dir):
    return _scrape(spark, raw_dir, "teams", I.scrape_teams)


def scrape_champion_roles(spark, raw_dir):
    return _scrape(spark, raw_dir, "champ_roles",
                   lambda pages: M.champion_roles(I.role_picks(pages)))


def dead_letters(spark, raw_dir):
    """Record tournaments whose first match-list fetch failed in the ledger."""
    r = Raw(spark, raw_dir)
    lake = Lake(spark)
    entries = I.dead_letters(r.pages, r.typed("tournaments"))
    lake.overwrite(entries, "monitoring", "dead_letters_run")
    written = lake.read("monitoring", "dead_letters_run")
    lake.append_ledger(written)
    return written


def scrape_matches(spark, raw_dir):
    """Land every worklist tournament's matches; record failed fetches."""
    r = Raw(spark, raw_dir)
    lake = Lake(spark)

    def run():
        matches, failed = I.scrape_matches(r.pages, r.typed("tournaments"))
        count = lake.overwrite(matches, "raw", "matches")
        n_failed = lake.append_ledger(failed)
        if n_failed:
            lake.log_run(I.SCRAPE_MATCHES, "PARTIAL_FAILURE", count,
                         f"{n_failed} tournaments failed")
        return count

    logged(lake, I.SCRAPE_MATCHES, run)
    return lake.read("raw", "matches")


def warehouse_checks(spark, raw_dir):
    """How many items each check of the typed tables examined and failed; failed ones go to the quarantine table."""
    r = Raw(spark, raw_dir)
    return warehouse_checks_into(Lake(spark), r.raw("matches"), **{n: r.typed(n) for n in K.TABLES})


def warehouse_checks_into(lake: Lake, raw_matches: DataFrame, **typed: DataFrame) -> DataFrame:
    """Checks and their items are counted while the failed ones are written."""
    seen = Observation("checks")
    counts = [F.count_if((F.col("check") == c) & F.col(of)).alias(f"{c}_{of}") for c in K.CHECKS for of in ("checked", "failed")]

    def run():
        items = K.examined_items(raw_matches=raw_matches, **typed).withColumn("checked", F.lit(True)).observe(seen, *counts)
        return lake.overwrite(items.filter("failed").select("check", "item"), "monitoring", "quarantine")

    logged(lake, "warehouse_checks", run)
    return lake.spark.createDataFrame([(c, seen.get[f"{c}_checked"], seen.get[f"{c}_failed"]) for c in K.CHECKS],
                                      "check string, checked long, failed long")


# -- incremental jobs over a lake's raw layer ---------------------------------------------

def ingest_new_games_into(lake: Lake, pages: DataFrame) -> DataFrame:
    """Append team and player rows of listed games not yet landed; returns the
    appended team rows.  A rerun appends nothing.

    Team and player rows count together: a load that stops midway has appended
    nothing. Each target is judged on its own, so games that an earlier load left
    without player rows get them.
    """
    appended = []

    def run():
        teams, players = I.new_game_rows(
            pages, lake.read("raw", "matches"), lake.read("raw", "games"), lake.read("raw", "player_games"))
        appended.extend(lake.append_together({("raw", "games"): teams, ("raw", "player_games"): players}))
        return appended[0].count()

    logged(lake, "ingest_new_games", run)
    return appended[0]


#: What the champion statistics are made of: the counts, the listing of games and the rows they cover.
CHAMPION_TABLES = ("champion_counts", "champion_listing", "champion_counted", "champion_meta")


def _champion_tables(lake: Lake, counts: DataFrame, listing: DataFrame, *rows: int) -> dict[tuple[str, str], DataFrame]:
    covered = lake.spark.createDataFrame([rows], "games long, player_games long")
    return {("marts", name): table for name, table in zip(CHAMPION_TABLES, (counts, listing, covered, N.champion_rates(counts)))}


def refresh_champion_meta_into(lake: Lake, pages) -> DataFrame:
    """Ingest new games from the pages that ``pages()`` gives, bring the champion
    statistics up to date, and return every figure that changed.

    Only new games and those that matches now list otherwise are counted. They
    become visible together with the statistics, so a run that stops midway
    counts nothing twice. All landed games are counted first where there are no
    statistics yet, or where other jobs have landed games since.
    """
    published = ("marts", "champion_meta")
    before = []

    def run():
        matches, tournaments, games, lines = (lake.read("raw", n) for n in ("matches", "tournaments", "games", "player_games"))
        listing = settled(N.game_listing(matches, tournaments))
        landed = games.count(), lines.count()
        before.extend(lake.versions(*published))
        if not before or tuple(lake.read("marts", "champion_counted").head()) != landed:
            counts = settled(N.champion_counts(games, lines, listing))
            lake.append_together({}, _champion_tables(lake, counts, listing, *landed))
            before.extend(() if before else lake.versions(*published))
        counts, old_listing = (lake.read("marts", n) for n in CHAMPION_TABLES[:2])

        new_games, new_lines = map(settled, I.new_game_rows(pages(), matches, games, lines))
        changed = settled(N.changed_games(old_listing, listing, new_games, new_lines))
        of_changed = lambda rows: rows.join(changed, "game_url", "left_semi")
        was = N.champion_counts(of_changed(games), of_changed(lines), of_changed(old_listing))
        now = N.champion_counts(of_changed(games.unionByName(new_games, allowMissingColumns=True)),
                                of_changed(lines.unionByName(new_lines, allowMissingColumns=True)), of_changed(listing))
        counts = settled(N.updated(counts, was, now))
        written = lake.append_together(
            {("raw", "games"): new_games, ("raw", "player_games"): new_lines},
            _champion_tables(lake, counts, listing, landed[0] + new_games.count(), landed[1] + new_lines.count()))
        return written[-1].count()

    logged(lake, "refresh_champion_meta", run)
    old, new = lake.read(*published, version=before[-1]), lake.read(*published)
    figures = [c for c in new.columns if c not in N.KEYS]
    return row_changes(old, new, list(N.KEYS), figures).select(*N.KEYS, "change", F.inline(F.array(F.coalesce("new", "old"))))


def resume_interrupted_ingest_into(lake: Lake, pages: DataFrame) -> DataFrame:
    """Append player rows of listed games that have team rows but no player rows."""
    def run():
        rows = I.interrupted_player_rows(pages, lake.read("raw", "matches"), lake.read("raw", "games"),
                                         lake.read("raw", "player_games"))
        lake.overwrite(rows, "staging", "resumed_player_rows")
        return lake.append(lake.read("staging", "resumed_player_rows"), "raw", "player_games")

    logged(lake, "resume_interrupted_ingest", run)
    return lake.read("staging", "resumed_player_rows")


def retry_failed_matches_into(lake: Lake, pages: DataFrame) -> DataFrame:
    """Replay un-retried match-list failures once; returns the appended match rows.

    The rows and the marks of the replayed failures count together, so a replay
    that stops midway can run again.
    """
    appended = []

    def run():
        recovered, marks = I.replay_failed(lake.ledger(), pages)
        appended.extend(lake.append_together({("raw", "matches"): recovered, ("monitoring", "failed_scrapes"): marks}))
        return appended[0].count()

    logged(lake, "retry_failed_matches", run)
    return appended[0]


# -- the full mart build -----------------------------------------------------------------

def build_marts_into(lake: Lake, raw: Raw) -> DataFrame:
    """Rebuild typed tables, staging views, intermediate models, the player
    dimension and the marts in dependency order; returns one row per model.

    The enriched player lines are written once, partitioned by season, and
    every model reads that table, so the joins behind it run once per build
    and season filters prune partitions.
    """
    spark = lake.spark
    built = []

    def table(df, layer, name, partition_by=()):
        obs_rows = logged(lake, f"build_{layer}_{name}", lambda: lake.overwrite(df, layer, name, partition_by))
        out = lake.read(layer, name)
        out.createOrReplaceTempView(f"{layer}_{name}")
        built.append((layer, name, "table", obs_rows))
        return out

    def view(df, layer, name):
        df.createOrReplaceTempView(f"{layer}_{name}")
        built.append((layer, name, "view", None))
        return df

    typed = {n: table(L.LOADS[n](raw.raw(n)), "typed", n) for n in L.LOADS}
    for n in L.LOADS:
        view(L.staging_view(typed[n], n), "staging", n)
    enriched = table(M.player_games_enriched(typed["player_games"], typed["matches"],
                                             typed["tournaments"]),
                     "intermediate", "player_games_enriched", partition_by=("season",))
    picks = table(M.draft_picks(typed["games"]), "marts", "draft_picks")
    bans = table(M.draft_bans(typed["games"]), "marts", "draft_bans")
    view(M.current_rosters(enriched), "intermediate", "current_rosters")
    pools = table(M.player_champion_pools(enriched, typed["games"]),
                  "intermediate", "player_champion_pools")
    view(M.team_draft_tendencies(enriched, picks, bans), "intermediate", "team_draft_tendencies")
    dim = table(M.dim_player(pools, typed["champ_roles"], typed["players"]), "dims", "dim_player")
    table(M.champion_meta(typed["games"], enriched, picks, bans), "marts", "champion_meta")
    table(M.game_stats(typed["games"], typed["matches"]), "marts", "game_stats")
    table(M.match_results(typed["matches"]), "marts", "match_results")
    table(M.player_bans_against(enriched, dim, bans, typed["champ_roles"]),
          "marts", "player_bans_against")
    table(M.player_champion_stats(enriched, typed["games"]), "marts", "player_champion_stats")
    table(M.player_game_stats(typed["player_games"]), "marts", "player_game_stats")
    table(M.player_season_stats(typed["players"]), "marts", "player_season_stats")
    table(M.team_season_stats(typed["teams"]), "marts", "team_season_stats")
    return spark.createDataFrame(built, "layer string, name string, kind string, rows long")


def build_marts(spark, raw_dir):
    """Full rebuild of every layer from the landed raw tables."""
    return build_marts_into(Lake(spark), Raw(spark, raw_dir))


def staging_views(spark, raw_dir):
    """Register the seven staging views over the typed tables; one row per view
    with its row count."""
    raw = Raw(spark, raw_dir)
    counts = None
    for n in L.LOADS:
        v = L.staging_view(raw.typed(n), n)
        v.createOrReplaceTempView(f"staging_{n}")
        c = v.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"staging_{n}").alias("view"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts

"""What was known about both teams before each match.

Nothing from a match's day or later enters its preview. Matches are first
summed up per team and day, so that a team's history has one row for each day
it played, however many matches it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import columns as C
from matchlake.operators.dedupe import one_per_key
from matchlake.plans.loads import player_lines

#: Matches that count as recent.
RECENT = 10


def match_sides(raw_matches: DataFrame) -> DataFrame:
    """Two rows per dated match of two different teams, one for each team.

    ``place`` orders the matches of a day by the number in their address.
    """
    rows = raw_matches.select(
        "match_name", "tournament", "match_url", "team1", "team2", "winner", C.parse_date("date").alias("date"), "game_urls") \
        .filter("match_name != '' and match_url != '' and date is not null and team1 != '' and team2 != '' and team1 != team2")
    sides = F.explode(F.array(*[F.struct(F.col(a).alias("team"), F.col(b).alias("opponent"))
                                for a, b in (("team1", "team2"), ("team2", "team1"))]))
    number = F.regexp_extract("match_url", "/game/stats/([0-9]+)", 1).try_cast("decimal(38,0)")
    return one_per_key(rows, ["tournament", "match_url"]).withColumn("side", sides).select(
        "tournament", "match_url", "date", "side.*", F.struct(number.alias("number"), "match_url", "tournament").alias("place"),
        F.coalesce(F.col("winner") == F.col("side.team"), F.lit(False)).cast("int").alias("won"),
        C.parse_list("game_urls").alias("game_urls"))


def _lineups(sides: DataFrame, raw_player_games: DataFrame) -> DataFrame:
    """Per team and day, who played in the day's latest match that has player lines."""
    lines = player_lines(raw_player_games).select("game_url", "team", "player_name").distinct()
    listed = sides.select("team", "date", "place", F.explode(F.array_distinct("game_urls")).alias("game_url"))
    played = listed.join(lines, ["game_url", "team"]).groupBy("team", "date", "place") \
        .agg(F.array_sort(F.collect_set("player_name")).alias("lineup"))
    return played.groupBy("team", "date").agg(F.max_by("lineup", "place").alias("lineup"))


def match_previews(raw_matches: DataFrame, raw_player_games: DataFrame) -> DataFrame:
    """Each team's record, form, rest, head-to-head and last line-up as known the day before every match."""
    sides = match_sides(raw_matches)
    latest_first = Window.partitionBy("team", "date").orderBy(F.col("place").desc())
    form = sides.select("team", "date", "won", "place").withColumn("nth", F.row_number().over(latest_first)) \
        .filter(F.col("nth") <= RECENT).groupBy("team", "date") \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "won"))), lambda m: m["won"]).alias("form"))
    days = sides.groupBy("team", "date").agg(F.count("*").alias("matches"), F.sum("won").alias("wins")) \
        .join(form, ["team", "date"]).join(_lineups(sides, raw_player_games), ["team", "date"], "left")

    by_day = Window.partitionBy("team").orderBy("date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Each of these days has a match at least, so no more of them can matter.
    last_days = F.collect_list(F.struct("date", "form")).over(by_day.rowsBetween(-RECENT, -1))
    recent = F.slice(F.flatten(F.reverse(F.array_sort(last_days))["form"]), 1, RECENT)
    known = days.select(
        "team", "date", F.coalesce(F.sum("matches").over(before), F.lit(0)).alias("past_matches"),
        F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("past_wins"),
        F.aggregate(recent, F.lit(0).cast("long"), lambda total, won: total + won).alias("recent_wins"),
        F.date_diff("date", F.lag("date").over(by_day)).alias("days_rest"),
        F.coalesce(F.last("lineup", ignorenulls=True).over(before), F.array().cast("array<string>")).alias("lineup"))

    pair_before = Window.partitionBy("team", "opponent").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    met = sides.groupBy("team", "opponent", "date").agg(F.count("*").alias("matches"), F.sum("won").alias("wins")).select(
        "team", "opponent", "date", F.coalesce(F.sum("matches").over(pair_before), F.lit(0)).alias("met"),
        F.coalesce(F.sum("wins").over(pair_before), F.lit(0)).alias("met_won"))
    return sides.select("tournament", "match_url", "team", "opponent", "date").join(known, ["team", "date"]) \
        .join(met, ["team", "opponent", "date"]).select(
            "tournament", "match_url", "team", "opponent", "date", "past_matches", "past_wins", "recent_wins",
            "days_rest", "met", "met_won", "lineup")

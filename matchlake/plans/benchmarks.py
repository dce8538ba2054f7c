"""What a weak, a usual and an excellent game look like in each role.

Player lines are summed up in quantile sketches per season, patch and role.
Sketches merge, so benchmarks over several seasons need the stored summaries
only, not the lines behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.plans import models as M

MEASURES = ("kills", "deaths", "assists", "cs", "kda")

#: Size of a sketch. Its ranks are off by 0.4% at most in 99 of 100 cases, merged or not.
SKETCH_SIZE = 800

SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def role_summaries(player_games: DataFrame, matches: DataFrame, tournaments: DataFrame, champ_roles: DataFrame) -> DataFrame:
    """``items`` and their ``sketch`` per season, patch, role and measure of the typed player lines.

    A line's role is the primary one of its champion; lines without one are
    left out. A game that matches of several seasons or patches list counts in each.
    """
    placed = M.listed_contexts(matches, tournaments).select("game_url", "season", "patch").distinct()
    roles = champ_roles.filter("primary_role != ''").select(F.col("champion_name").alias("champion"), F.col("primary_role").alias("role"))
    takedowns = F.col("kills").cast("double") + F.col("assists")
    lines = player_games.join(roles, "champion").join(placed, "game_url", "left") \
        .withColumn("kda", F.when(F.col("deaths") == 0, takedowns).otherwise(takedowns / F.col("deaths")))
    summed = lines.groupBy("season", "patch", "role").agg(*[
        F.struct(F.lit(m).alias("measure"), F.count(m).alias("items"),
                 F.kll_sketch_agg_double(F.col(m).cast("double"), SKETCH_SIZE).alias("sketch")).alias(m) for m in MEASURES])
    return summed.select("season", "patch", "role", F.inline(F.array(*MEASURES))).filter("items > 0")


def benchmarks(summaries: DataFrame) -> DataFrame:
    """The values that 10%, 50% and 90% of all items don't exceed, per patch, per season and over all seasons."""
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), season.alias("season"), patch.alias("patch")) for level, season, patch in (
        ("patch", F.col("season"), F.col("patch")), ("season", F.col("season"), none), ("all", none, none))])
    merged = summaries.select(F.explode(levels).alias("at"), "role", "measure", "items", "sketch") \
        .groupBy("at.level", "at.season", "at.patch", "role", "measure") \
        .agg(F.sum("items").alias("items"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("level", "season", "patch", "role", "measure", "items", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()])

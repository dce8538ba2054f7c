"""Champion statistics kept up to date by changes equal those counted anew."""

import pytest
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.plans import loads as L
from matchlake.plans import models as M
from matchlake.sources.tables import Lake, read_raw

PUBLISHED = ("marts", "champion_meta")


@pytest.fixture
def lake(spark, data_dir, scratch_dir):
    lake = Lake(spark, scratch_dir)
    for name in ("matches", "tournaments", "games", "player_games"):
        lake.overwrite(read_raw(spark, f"{data_dir}/sf0.001", f"raw_{name}"), "raw", name)
    return lake


@pytest.fixture
def pages(spark, data_dir):
    return read_raw(spark, f"{data_dir}/sf0.001", "fetched_pages")


def counted_anew(lake):
    games, lines, matches, tournaments = (L.LOADS[n](lake.read("raw", n)) for n in ("games", "player_games", "matches", "tournaments"))
    return rows(M.champion_meta(games, M.player_games_enriched(lines, matches, tournaments), M.draft_picks(games), M.draft_bans(games)))


def rows(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}


def differences(old, new):
    kind = lambda k: "added" if k not in old else "removed" if k not in new else "changed"
    return {k: (kind(k), *new.get(k, old.get(k))) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}


def test_refreshes_equal_a_full_count(spark, lake, pages):
    before = counted_anew(lake)
    half = pages.filter("kind != 'game' or page_id % 2 = 0")
    for arrived in (half, pages):
        changes = rows(jobs.refresh_champion_meta_into(lake, lambda: arrived))
        after = counted_anew(lake)
        assert rows(lake.read(*PUBLISHED)) == after
        assert changes == differences(before, after) and changes
        before = after
    assert jobs.refresh_champion_meta_into(lake, lambda: pages).count() == 0
    assert {r.status for r in lake.run_log().collect()} == {"SUCCESS"}

    # Matches that change patch, and one that is no longer listed, move their games.
    matches = lake.read("raw", "matches").withColumn("patch", F.when(F.hash("match_url") % 3 == 0, "99.1").otherwise(F.col("patch")))
    lake.overwrite(matches.filter(F.hash("match_url") % 7 != 0), "raw", "matches")
    # Games that another job lands or corrects count too.
    lake.append(lake.read("raw", "games").limit(6).withColumn("game_url", F.concat("game_url", F.lit("again"))), "raw", "games")
    changes = rows(jobs.refresh_champion_meta_into(lake, lambda: pages))
    assert rows(lake.read(*PUBLISHED)) == counted_anew(lake)
    assert changes == differences(before, counted_anew(lake)) and changes


def test_a_refresh_stopped_midway_counts_nothing_twice(spark, lake, pages, monkeypatch):
    jobs.refresh_champion_meta_into(lake, lambda: pages.limit(0))
    before = rows(lake.read(*PUBLISHED)), lake.read("raw", "games").count()
    rates = jobs.N.champion_rates
    monkeypatch.setattr(jobs.N, "champion_rates", lambda counts: rates(counts).withColumn("wins", F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        jobs.refresh_champion_meta_into(lake, lambda: pages)
    assert (rows(lake.read(*PUBLISHED)), lake.read("raw", "games").count()) == before
    assert lake.run_log().orderBy("run_timestamp").tail(1)[0].status == "FAILED"
    monkeypatch.undo()
    jobs.refresh_champion_meta_into(lake, lambda: pages)
    assert rows(lake.read(*PUBLISHED)) == counted_anew(lake)

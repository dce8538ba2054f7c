"""Physical plan checks: Python only in extraction, no cartesian products,
filters and column pruning reaching the Parquet scans."""

import re

import pytest

from matchlake import jobs
from matchlake.plans import ingest

MODELS = ["champion_meta", "team_draft_tendencies", "player_champion_pools", "player_champion_stats",
          "dim_player", "player_bans_against", "current_rosters", "game_stats", "load_player_games"]
EXTRACTIONS = ["extract_team_games", "extract_player_games", "extract_matches", "extract_role_picks"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", MODELS)
def test_models_stay_in_the_jvm(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("Python", "MapInArrow", "ArrowEval", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in p


@pytest.mark.parametrize("name", ["champion_meta", "champion_meta_by_split", "current_rosters", "team_rosters_history",
                                  "player_champion_stats", "player_form", "game_stats", "pending_games"])
def test_games_are_not_broadcast(spark, data_dir, name):
    assert not re.search(r"Broadcast\w+Join \[[^\]]*game_url", plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")))


@pytest.mark.parametrize("name", ["champion_pairs", "pending_games"])
def test_tasks_share_the_games(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"Exchange hashpartitioning\(game_url\S*, \d+\), REPARTITION_BY_NUM", p)


def test_tasks_share_games_without_lines(spark, data_dir):
    raw = jobs.Raw(spark, f"{data_dir}/sf0.001").raw
    pages = jobs.Raw(spark, f"{data_dir}/sf0.001").pages
    p = plan(ingest.interrupted_player_rows(pages, raw("matches"), raw("games"), raw("player_games")))
    assert re.search(r"REPARTITION_BY_NUM[^\n]*\n(?:(?!.*Exchange).*\n)*.*/raw_games\.parquet", p)


@pytest.mark.parametrize("name", EXTRACTIONS)
def test_extraction_pushes_kind_filter(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = formatted(spark, df)
    assert "MapInArrow" in plan(df)
    assert "EqualTo(kind," in text
    assert "CartesianProduct" not in plan(df)


def test_pending_games_prunes_columns(spark, data_dir):
    text = formatted(spark, jobs.pending_games(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<game_urls:string>" in text
    assert "ReadSchema: struct<game_url:string>" in text

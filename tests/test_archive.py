"""The page archive: what it keeps, and how extraction reads it."""

import datetime
import uuid

from matchlake import jobs
from matchlake.operators.extract import extract_team_games
from matchlake.sources.tables import Lake, read_raw

PAGES = "page_id long, url string, kind string, params map<string,string>, status int, body string, fetched_at timestamp"


def fetch(page_id, day, body, kind="game", url="u", params=None, status=200):
    return (page_id, url, kind, params or {}, status, body, datetime.datetime(2026, 1, day))


def test_unchanged_fetches_are_stored_once(spark, tmp_path):
    ab, ba = {"a": "1", "b": "2"}, {"b": "2", "a": "1"}
    pages = spark.createDataFrame([
        fetch(1, 5, "é", params=ab), fetch(2, 3, "é", params=ba), fetch(3, 6, "changed", params=ab), fetch(4, 7, "é", params=ab),
        fetch(5, 1, "é", params=ab, status=500), fetch(6, 1, ""), fetch(7, 1, None), fetch(8, 9, "é", url="v"), fetch(9, 3, "é", params=ab),
        fetch(10, 1, "é", kind="match"), fetch(11, 1, None, kind="teams")], PAGES)
    lake = Lake(spark, str(tmp_path / uuid.uuid4().hex))
    for _ in range(2):
        report = jobs.archive_pages_into(lake, lambda: pages)
        assert sorted(map(tuple, report.collect())) == [("game", 9, 3, 3, 3, 11), ("match", 1, 0, 0, 1, 2), ("teams", 1, 1, 0, 0, 0)]
        kept = lake.read("archive", "pages").select(*pages.columns).collect()
        assert sorted(r.page_id for r in kept) == [2, 3, 8, 10]
        assert {r.page_id: r for r in kept} == {r.page_id: r for r in pages.collect() if r.page_id in (2, 3, 8, 10)}
        assert sorted(map(tuple, lake.read("archive", "repeated_fetches").collect())) == [(1, 2), (4, 2), (9, 2)]


def test_many_tasks_share_the_pages_of_one_kind(spark, data_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / uuid.uuid4().hex))
    pages = read_raw(spark, f"{data_dir}/sf0.1", "fetched_pages")
    jobs.archive_pages_into(lake, lambda: pages)
    rows = extract_team_games(lake.read("archive", "pages"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PartitionFilters: [isnotnull(kind" in plan
    assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    busy = rows.selectExpr("spark_partition_id() as task").distinct().count()
    assert busy >= spark.sparkContext.defaultParallelism

"""Tables of the lake under refreshes, appends and failures."""

import uuid

import pytest

from matchlake import jobs
from matchlake.sources.tables import Lake


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / uuid.uuid4().hex))


def test_readers_keep_their_version(spark, lake):
    lake.overwrite(spark.range(3), "typed", "t")
    first = lake.read("typed", "t")
    assert lake.overwrite(spark.range(5), "typed", "t") == 5
    assert lake.overwrite(spark.range(7), "typed", "t") == 7
    assert (first.count(), lake.read("typed", "t").count()) == (3, 7)


def test_appends_widen_the_current_version(spark, lake):
    lake.append(spark.range(2), "raw", "t")
    lake.append(spark.range(3).selectExpr("id", "'x' as more"), "raw", "t")
    assert lake.read("raw", "t").columns == ["id", "more"] and lake.read("raw", "t").count() == 5


def test_refresh_by_partition(spark, lake):
    rows = spark.range(20).selectExpr("id", "case when id % 4 > 0 then id % 4 end as season")
    assert lake.overwrite(rows, "marts", "t", ("season",)) == 20
    assert {tuple(r) for r in lake.read("marts", "t").collect()} == {tuple(r) for r in rows.collect()}


def test_missing_input_is_logged_as_failed(spark, tmp_path):
    with pytest.raises(Exception):
        jobs.scrape_players(spark, str(tmp_path / "absent"))
    last = Lake(spark).run_log().filter("pipeline_name = 'scrape_players'").orderBy("run_timestamp").tail(1)[0]
    assert last.status == "FAILED" and last.error


def test_appends_that_count_together(spark, lake):
    lake.overwrite(spark.range(2), "raw", "a")
    rows = lake.append_together({("raw", "a"): spark.range(3).selectExpr("id", "1 as more"), ("monitoring", "b"): spark.range(4)})
    assert [r.count() for r in rows] == [3, 4]
    assert (lake.read("raw", "a").count(), lake.read("monitoring", "b").count()) == (5, 4)
    assert lake.read("raw", "a").columns == ["id", "more"]
    lake.overwrite(spark.range(1), "raw", "a")
    assert (lake.read("raw", "a").count(), lake.read("raw", "a", version=1).count()) == (1, 5)


def test_a_job_stopped_between_its_appends_leaves_no_rows(spark, lake):
    lake.append(spark.range(2), "raw", "a")
    broken = spark.range(3).selectExpr("cast(raise_error('stopped') as long) as id")
    with pytest.raises(Exception, match="stopped"):
        lake.append_together({("raw", "a"): spark.range(3), ("raw", "b"): broken})
    assert lake.read("raw", "a").count() == 2
    lake.append_together({("raw", "a"): spark.range(3), ("raw", "b"): spark.range(3)})
    assert (lake.read("raw", "a").count(), lake.read("raw", "b").count()) == (5, 3)

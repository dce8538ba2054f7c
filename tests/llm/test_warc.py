import hashlib
import uuid

from matchlake.llm import warc
from matchlake.llm.shared import fresh_path
from matchlake.llm.warc import archive_round_trip


def brute(rows):
    digest = lambda h: hashlib.sha256((h or "").encode()).hexdigest()
    first = {}
    for i, _, h in rows:
        first[h or ""] = min(i, first.get(h or "", i))
    out = []
    for i, _, h in rows:
        size = len((h or "").encode())
        again = size >= 100 and first[h] != i
        out.append((i, size, digest(h), "revisit" if again else "response", first[h] if again else None))
    return sorted(out, key=str)


def test_round_trip_with_records_inside_payloads(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [None, "", "short", "short", "é" * 50, "é" * 50, "x" * 99, "x" * 99, inner, "a" + inner * 3 + "b", "WARC/1.0\r\n",
             "\r\n\r\nWARC/1.0\r\n\r\n", inner + "z" * 100, inner + "z" * 100, "long\n" * 100_000]
    rows = [(i, ["http://a.example/", None, "bad\r\nurl"][i % 3], h) for i, h in enumerate(pages, 5)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, n int")
    for parts in (1, 4):
        got = archive_round_trip(df.repartition(parts), fresh_path(spark, "archives"))
        assert sorted(map(tuple, got.collect()), key=str) == brute(rows)


def test_archives_are_split_over_tasks(spark):
    rows = [(i, "u", uuid.uuid4().hex * 40) for i in range(300)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = archive_round_trip(df, fresh_path(spark, "archives")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_splits_change_between_reads(spark, monkeypatch):
    inner = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, "u", uuid.uuid4().hex * 20 + (inner + "WARC/1.0\r\n" * 2 if i % 3 else "") + str(i)) for i in range(120)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    sizes = iter([20_000, 7_000, 50_000] * 9)
    settled = warc.settled

    def settled_on_another_cluster(found):
        result = settled(found)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(next(sizes)))
        return result

    monkeypatch.setattr(warc, "settled", settled_on_another_cluster)
    try:
        got = archive_round_trip(df, fresh_path(spark, "archives")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_round_trip(df, fresh_path(spark, "archives")).count() == 0

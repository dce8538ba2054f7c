import hashlib
import re
import uuid
from collections import defaultdict

from matchlake.llm import exact_dedup
from matchlake.llm.exact_dedup import deduplicate


def brute(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                  for k, g in groups.items() for _, i in g)


def test_one_row_stays_for_each_text(spark):
    rows = [(9, "a b"), (3, "ab"), (4, "a  b"), (2, "a\t\nb "), (1, None), (5, ""), (6, " "), (7, "é "), (8, "é"),
            (10, "x" * 100_000), (11, "x" * 100_000 + "\x0b")]
    df = spark.createDataFrame([(*r, "z", 1) for r in rows], "doc_id long, text string, text_sha256 string, kept int")
    index = f"digests_{uuid.uuid4().hex}"
    assert sorted(map(tuple, deduplicate(df, index, 2).collect())) == brute(rows)

    more = spark.createDataFrame([(20, "A b"), (21, "a b c"), (22, "a\nb")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(more, index, 2).collect()}
    assert got == {20: (20, True), 21: (21, True), 22: (2, False)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert deduplicate(df, f"digests_{uuid.uuid4().hex}", 2).count() == 0


def test_a_named_batch_can_run_again(spark):
    index = f"digests_{uuid.uuid4().hex}"
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "two")], "doc_id long, text string")
    first = sorted(map(tuple, deduplicate(docs, index, batch="monday").collect()))
    assert [row[3] for row in first] == [True, True, False]
    assert sorted(map(tuple, deduplicate(docs, index, batch="monday").collect())) == first
    assert not any(r.kept for r in deduplicate(docs, index, batch="tuesday").collect())


def test_a_new_index_has_buckets_for_its_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 10)
    index = f"digests_{uuid.uuid4().hex}"
    docs = spark.range(205).selectExpr("id as doc_id", "cast(id % 100 as string) as text")
    assert deduplicate(docs, index).filter("kept").count() == 100
    assert exact_dedup._buckets(spark, index) == 21
    assert deduplicate(docs.limit(3), index).filter("kept").count() == 0 and spark.table(index).count() == 100

"""Exact deduplication against a persistent index of text digests.

Texts are equal when they are identical without their ASCII white space. The
index is a table with one row per distinct text, bucketed and sorted by
digest. New digests are compared with it by a sort-merge anti-join, and those
that are new are appended, so a corpus can grow batch by batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.shared import settled

#: Buckets of a new index: one for so many rows of its first batch, but at least a few.
BUCKET_ROWS, LEAST_BUCKETS = 2_000_000, 16


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, code points of the original text, and SHA-256 of the text without white space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).alias("points"),
                       F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("text_sha256"))


def _buckets(spark: SparkSession, index: str) -> int:
    """The number of buckets that an index was created with."""
    described = spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'")
    return int(described.head()["data_type"])


def deduplicate(docs: DataFrame, index: str, buckets: int | None = None, batch: str | None = None) -> DataFrame:
    """Add the new texts of ``docs`` to table ``index`` and say which rows stay.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that
    stands for the text), ``group_size`` (rows with the text in this batch),
    ``kept`` and ``text_sha256``. Within a batch, the row with the most code
    points stays, then the smallest ``doc_id``; a text that the index already
    holds keeps its earlier row, and all its new rows are dropped.

    Each bucket of the index is joined by one task. A new index has as many as
    its first batch needs; give ``buckets`` if much larger ones will follow.

    A job that may stop and run again names its ``batch``: what the index holds
    of the same batch counts as new, so the second run gives what the first did.

    Null counts as empty, and empty texts equal each other. Where whole rows
    are repeated, each copy has the same ``kept``. An empty table adds nothing.
    """
    spark = docs.sparkSession
    found = settled(digests(docs))
    first = F.min(F.struct((-F.col("points")).alias("points"), "doc_id"))
    groups = found.groupBy("text_sha256").agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    if not spark.catalog.tableExists(index):
        _append(groups.select("text_sha256", "keep_id").limit(0), index,
                buckets or max(LEAST_BUCKETS, -(-found.count() // BUCKET_ROWS)))
    held = spark.table(index)
    new = groups.select("text_sha256", "keep_id").join(held.hint("merge"), "text_sha256", "left_anti")
    batch = batch or uuid.uuid4().hex
    _append(new, index, _buckets(spark, index), batch)
    spark.catalog.refreshTable(index)
    held = spark.table(index)
    sizes = groups.select("text_sha256", "group_size")
    # Settled apart, so that Spark can split a text that very many rows share.
    chosen = settled(sizes.join(held.hint("merge"), "text_sha256"))
    return found.join(chosen, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("batch") == batch)).alias("kept"), "text_sha256")


def _append(rows: DataFrame, index: str, buckets: int, batch: str = "") -> None:
    rows.withColumn("batch", F.lit(batch)).repartition(buckets, "text_sha256").write.format("parquet") \
        .mode("append").bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index)

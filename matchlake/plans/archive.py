"""The page archive: stored fetches laid out for extraction.

The archive keeps each good fetch whole, unless an earlier one has the same
kind, URL, parameters and body. Kinds are apart, so a job reads only its own
pages, and row groups are small, so many tasks can share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.sources.pages import is_success

#: Row groups of half a megabyte, compressed: the least that one task reads.
LAYOUT = {"parquet.block.size": 512 << 10, "parquet.page.size": 256 << 10}


def judge_fetches(pages: DataFrame) -> DataFrame:
    """``page_id``, ``kind``, ``good``, ``same_as`` and ``bytes`` of every fetch, without its body.

    ``same_as`` is the earliest good fetch that a repeated one equals. Bodies are
    compared by digest, so none is shuffled.
    """
    identity = ["kind", "url", "entries", "digest"]
    fetches = pages.select(
        "page_id", "kind", "url", F.array_sort(F.map_entries("params")).alias("entries"), "fetched_at",
        is_success().alias("good"), F.sha2(F.col("body").cast("binary"), 256).alias("digest"),
        F.octet_length("body").cast("long").alias("bytes"))
    first = fetches.filter("good").groupBy(*identity).agg(F.min(F.struct("fetched_at", "page_id"))["page_id"].alias("first"))
    return fetches.join(first, identity, "left").select(
        "page_id", "kind", "good", F.when(F.col("good") & (F.col("page_id") != F.col("first")), F.col("first")).alias("same_as"), "bytes")


def archived(pages: DataFrame, judged: DataFrame) -> DataFrame:
    """The good fetches that repeat none, with all their columns."""
    repeated = judged.filter("same_as is not null").select("page_id")
    return pages.filter(is_success()).join(repeated, "page_id", "left_anti").select(*pages.columns)


def archive_report(judged: DataFrame) -> DataFrame:
    """How many fetches of each kind failed, repeated another or were stored, and the size of the stored ones."""
    stored = F.col("good") & F.col("same_as").isNull()
    return judged.groupBy("kind").agg(
        F.count("*").alias("fetches"), F.count_if(~F.col("good")).alias("failed"), F.count("same_as").alias("repeated"),
        F.count_if(stored).alias("stored"), F.coalesce(F.sum(F.when(stored, F.col("bytes"))), F.lit(0)).alias("stored_bytes"))

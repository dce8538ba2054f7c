"""Web pages as WARC archives: writing, and reading with verified record boundaries.

Archives are written by Spark's text writer, whose line separator is the end
of a WARC record, so a lost task leaves no half-written archive.

Reading cuts archives at every occurrence of the record magic, in many tasks.
A payload may hold the magic too, so each cut is only a candidate. Its header
says where its successor starts. From the start of the file, these links are
followed by pointer jumping, and only candidates on the chain are records.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.shared import fresh_path, settled

MAGIC = "WARC/1.0\r\n"
LINE, BLANK = "\r\n", "\r\n\r\n"

#: The profile of a revisit record whose payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

#: Payloads of fewer bytes are always stored.
LEAST_REVISIT = 100

#: Records in one archive, at most; a chain is verified by one task.
ARCHIVE_RECORDS = 50_000

CHAIN = "id long, record long, piece int, pieces int"


def _digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the
    smallest ``page_id`` is stored; the others become revisit records that
    refer to it. A null page has an empty payload, a null url an empty one.

    The digests of copied payloads are written first, so that Spark knows
    their size: it broadcasts few of them, and shuffles payloads for many.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload"), _digest(payload).alias("digest"))
    copied = rows.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest") \
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    known = fresh_path(pages.sparkSession, "copied-payloads")
    copied.write.parquet(known)
    copied = pages.sparkSession.read.parquet(known)
    again = F.col("page_id") != F.col("original")
    head = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.lower(F.hex("digest"))),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.when(again, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(F.octet_length("payload"))),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws(LINE, *head), F.lit(BLANK), F.when(again, "").otherwise(F.col("payload")))
    rows.join(copied, "digest", "left").select(record.alias("value")).write \
        .option("lineSep", BLANK).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, f"(?i)(?:^|\r\n){name}: *<?(?:urn:page:|sha256:)?([^\r\n>]*)", 1)


def _chain(rows: pa.Table) -> pa.Table:
    """The segments of an archive that belong to records on its chain; ``record`` is a record's first segment."""
    rows = rows.sort_by([("block", "ascending"), ("id", "ascending")])
    size, ends = (rows[c].to_numpy().astype(np.int64) for c in ("size", "ends"))
    # The first segment precedes the first magic; every other one follows its own.
    starts = np.cumsum(size + len(MAGIC)) - size - len(MAGIC) * 2
    starts = np.append(starts, starts[-1] + len(MAGIC) + size[-1])
    n = len(size)
    goal = np.where(ends >= 0, starts[:-1] + len(MAGIC) + ends, -1)
    at = np.minimum(np.searchsorted(starts, goal), n)
    jump = np.append(np.where(starts[at] == goal, at, n), n)
    reached = np.zeros(n + 1, bool)
    reached[1:2] = size[0] == 0
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    records = np.flatnonzero(reached[:-1])
    pieces = np.diff(records, append=n)
    index = np.arange(records[0] if len(records) else n, n)
    ids, record = rows["id"].to_numpy(), np.repeat(records, pieces)
    return pa.table([pa.array(ids[index]), pa.array(ids[record]), pa.array(index - record, pa.int32()),
                     pa.array(np.repeat(pieces, pieces), pa.int32())], ["id", "record", "piece", "pieces"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``record_type``, ``refers_to``, ``digest`` and ``length`` of every record's payload as stored.

    Archives may be split over tasks; the chain of one archive is verified in
    one task, which sees a few numbers for each candidate. What follows a
    damaged record can't be reached and is left out.

    Segments are numbered in the first scan only. The second one, for payloads
    that hold the magic, finds them by file and digest, as Spark may split the
    archives differently by then.
    """
    cut = spark.read.option("lineSep", MAGIC).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    number = lambda name: F.expr(f"try_cast({name} as long)")

    def parsed(segments: DataFrame) -> DataFrame:
        return segments.withColumn("head", F.substring_index("value", BLANK, 1)).withColumn("body", F.octet_length("head") + 4) \
            .withColumn("claimed", _field(F.col("head"), "Content-Length")).withColumn("length", F.expr("try_cast(claimed as int)")) \
            .withColumn("digest", _digest(F.expr("substring(cast(value as binary), body + 1, length)")))

    found = settled(parsed(cut.withColumn("id", F.monotonically_increasing_id())).withColumn("page", _field(F.col("head"), "WARC-Record-ID"))
                    .withColumn("refers", _field(F.col("head"), "WARC-Refers-To")).select(
        "file", "block", "id", _digest(F.col("value")).alias("segment"), F.octet_length("value").alias("size"),
        F.coalesce(F.col("body") + F.col("length") + 4, F.lit(-1)).alias("ends"), "length", "digest",
        number("page").alias("page_id"), _field(F.col("head"), "WARC-Type").alias("record_type"), number("refers").alias("refers_to")))
    chain = settled(found.select("file", "block", "id", "size", "ends").groupBy("file").applyInArrow(_chain, CHAIN))
    records = found.join(chain.filter("piece = 0").select("id"), "id")
    if not chain.filter("pieces > 1").isEmpty():
        # Payloads that hold the magic are put together again before they are digested.
        pieces = settled(chain.filter("pieces > 1").join(found.select("id", "file", "segment"), "id"))
        place = ["file", "segment"]
        texts = cut.withColumn("segment", _digest(F.col("value"))) \
            .join(pieces.select(*place).distinct(), place).select(*place, "value").dropDuplicates(place)
        joined = pieces.join(texts, place).groupBy("record") \
            .agg(F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("parts")) \
            .select(F.col("record").alias("id"), F.array_join("parts.value", MAGIC).alias("value"))
        records = records.join(parsed(joined).select("id", F.col("digest").alias("whole")), "id", "left") \
            .withColumn("digest", F.coalesce("whole", "digest"))
    return records.select("page_id", "record_type", "refers_to", "digest", "length")


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives at ``path`` and return what they hold, one row per page.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the
    record it refers to. An empty table gives an empty result; repeated rows
    get a record each.
    """
    write_archives(pages, path)
    records = settled(read_archives(pages.sparkSession, path))
    # Settled apart, so that Spark can split a page that very many records refer to.
    stored = settled(records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("stored")) \
        .agg(F.max("digest").alias("stored_digest"), F.max("length").alias("stored_length")))
    joined = records.join(stored, F.col("refers_to") == F.col("stored"), "left")
    return joined.select("page_id", F.coalesce("stored_length", "length").cast("long").alias("payload_bytes"),
                         F.lower(F.hex(F.coalesce("stored_digest", "digest"))).alias("payload_digest"), "record_type", "refers_to")

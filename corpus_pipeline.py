"""A training corpus from raw documents, in five stages.

Toxic documents go, then exact copies, near duplicates and documents that hold
benchmark passages; what is left is encoded. Each stage is a function
``(spark, docs, sf_dir)`` whose result is written and read again as the next
one's ``docs``, so a stage that is repeated after a failure starts from files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import toxicity
from matchlake.llm.decontaminate import judge
from matchlake.llm.exact_dedup import deduplicate
from matchlake.llm.queries import piece_model, table
from matchlake.llm.sentencepiece_codec import encode_and_decode
from matchlake.llm.shared import fresh_path
from matchlake.llm.simhash import near_duplicates


def _free_name(docs: DataFrame) -> str:
    """A name longer than that of any column."""
    return "_" * (1 + max(map(len, docs.columns)))


def _staying(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``; rows without an id count as one id."""
    stays = _free_name(docs)
    return docs.join(ids.select(F.col("doc_id").alias(stays)), F.col("doc_id").eqNullSafe(F.col(stays)), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, also where a document was landed twice under the same id."""
    staying = _staying(docs, deduplicate(docs, f"corpus_digests_{uuid.uuid4().hex}").filter("kept"))
    digest = _free_name(docs)
    return staying.withColumn(digest, F.sha2(F.col("text").cast("binary"), 256)) \
        .dropDuplicates(["doc_id", digest]).drop(digest)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _staying(docs, near_duplicates(docs, words_each=4, max_bits=4).filter("doc_id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.filter(~judge(F.col("text"), table(spark, sf_dir, "benchmark"))["contaminated"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_and_decode(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

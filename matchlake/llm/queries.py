"""The corpus operations bound to a folder of tables, with production settings.

Each function takes ``(spark, folder)``; the folder holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import toxicity
from matchlake.llm.collocations import find_collocations
from matchlake.llm.decontaminate import find_contamination
from matchlake.llm.exact_dedup import deduplicate
from matchlake.llm.license_scan import scan_licenses
from matchlake.llm.lm_scoring import score_texts
from matchlake.llm.sentencepiece_codec import encode_and_decode
from matchlake.llm.shared import fresh_path
from matchlake.llm.simhash import near_duplicates
from matchlake.llm.substring_dedup import remove_repeats
from matchlake.llm.suffix_dedup import remove_earlier_strings
from matchlake.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from matchlake.llm.warc import archive_round_trip

#: Sites that are known to be good or bad.
URL_RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
             Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The BPE piece model in the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentencepiece_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, the text they decode to, and whether it is the original."""
    return encode_and_decode(table(spark, folder, "documents").select("doc_id", "text"), piece_model())


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), words_each=4, max_bits=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents"), width=35).drop("kept_text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def in_fold(folds: int, fold: int):
    """Whether ``doc_id`` falls in one of ``folds`` folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"), ~in_fold(5, 0))
    return docs.select("doc_id", in_fold(5, 0).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, all documents being new to an index of their own."""
    return deduplicate(table(spark, folder, "documents"), f"document_digests_{uuid.uuid4().hex}")


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six of seven folds."""
    scores = score_texts(table(spark, folder, "documents"), ~in_fold(7, 2))
    return scores.select("doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from WARC archives in the shared folder."""
    return archive_round_trip(table(spark, folder, "pages"), fresh_path(spark, "archives"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the models."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return find_collocations(table(spark, folder, "documents"), least=10, inside=50, top=2000)


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in strings that an earlier one holds, and a digest of the rest."""
    return remove_earlier_strings(table(spark, folder, "documents"), width=50).drop("kept_text")

"""Shared storage and packing for operations that run in several passes.

Several operations deal texts out into parts of bounded size and let parts ask
questions about their hashed keys ("does this key occur elsewhere?"). Keys go
to buckets by value, packed into one row per part and bucket instead of one
row per key, and only distinct keys travel, so a passage that a third of all
texts share costs one key per part.
"""

from __future__ import annotations

import uuid

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text in one part: at most so many, and at least so many while parts are fewer than shuffle partitions.
PART_BYTES, LEAST_PART_BYTES = 12 << 20, 1 << 20


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder that the cluster shares; without one, one in the warehouse."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not context.getCheckpointDir():
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return (named or context.getCheckpointDir()).rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new folder name in the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def count_parts(texts: DataFrame) -> int:
    """How many parts the column ``text`` fills."""
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).head()[0] or 0
    spread = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-total // PART_BYTES), min(spread, -(-total // LEAST_PART_BYTES)))


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as compressed differences."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = steps.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view("<u8")
    return np.cumsum(steps, dtype=np.uint64)


def by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The buckets that sorted keys fall in, by their leading 32 bits."""
    edges = np.array([(b << 32) // buckets << 32 for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(b, slice(s, e)) for b, (s, e) in enumerate(zip(cuts, cuts[1:])) if e > s]

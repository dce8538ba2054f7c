"""One row per key.

Scraped tables repeat rows, sometimes with different values for one key.
``one_per_key`` keeps, per key, the row whose remaining columns are smallest
(compared left to right, NULL first), so the survivor is the same on every
run and on every recomputation after a lost executor.

It is an aggregate, not a window: Spark combines rows map-side before the
shuffle, so a key holding a large share of all rows costs one row per map
task in the exchange instead of a giant sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one whole row per distinct ``keys``; NULL is an ordinary key value.

    The other columns must be orderable (no maps); loads de-duplicate while
    they are still text and type them afterwards.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row")) \
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])

"""Session settings the jobs rely on, and shared-folder lookup.

``configure`` applies the settings to a builder; a cluster deployment sets
the same keys in its submit configuration instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Settings every session running these jobs should carry.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, and turn joins into broadcasts once a side's measured
    # size is known to be small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Missing values and bad casts must become NULL through try_* functions,
    # never through a lenient session: keep ANSI on so that mistakes fail.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Stored pages reach 170 KB; keep Arrow batches to the HTML walk small so
    # that one batch stays far below executor memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Pages compress well: let tasks share small page stores by row groups.
    "spark.sql.files.openCostInBytes": "262144",
    # Readers of appended tables ask for merged schemas per read instead.
    "spark.sql.parquet.mergeSchema": "false",
    # Jobs report through the run log; no web server is needed.
    "spark.ui.enabled": "false",
}

#: Session key naming the folder under which the lake's layers live.
LAKE_ROOT_KEY = "spark.matchlake.root"


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Folder holding the lake's layers.

    Taken from ``spark.matchlake.root`` when set, else a ``matchlake`` folder
    in the session's warehouse directory, which a cluster places on shared
    storage.
    """
    value = spark.conf.get(LAKE_ROOT_KEY, None)
    if value:
        return value.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/matchlake"


def large_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the games, by shuffling them.

    Spark guesses sizes from files, and these compress so well that it would
    gather millions of rows on the driver to broadcast them.
    """
    return left.join(right.hint("merge"), on, how)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into all shuffle partitions of the session.

    Spark merges partitions by their compressed size, and rows of games compress
    so well that one task would sort millions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, so that a lost executor loses nothing.

    Without a checkpoint folder, one in the warehouse directory is used.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = checkpoint_dir(df.sparkSession)
        context.setCheckpointDir(named or df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return df.checkpoint()

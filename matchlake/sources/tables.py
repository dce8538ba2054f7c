"""Tables of the lake: read, overwrite, append, publish, and the run log.

A lake is a folder with one sub-folder per layer (``raw``, ``typed``,
``staging``, ``intermediate``, ``dims``, ``marts``, ``monitoring``) and one
Parquet folder per table.  Writes go through Spark's commit protocol, so a
lost executor's task is simply retried.  Every refresh writes a new version
folder; a version counts once Spark has marked it complete, and readers of an
earlier one keep their files.  Versions are numbered from 1 and can be read by
number; old ones stay until an operator removes them.  Appends go to the current version and may add columns; readers of
appended layers merge the schemas.  Appends to several tables can count
together, and with new versions of other tables: all become visible with one
commit record, or not at all.  Monitoring tables are append-only.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampType)

from matchlake.session import lake_root

RUN_LOG_SCHEMA = StructType([
    StructField("pipeline_name", StringType()), StructField("run_timestamp", TimestampType()),
    StructField("status", StringType()), StructField("records_processed", LongType()),
    StructField("error", StringType())])

LEDGER_SCHEMA = StructType([
    StructField("pipeline_name", StringType()), StructField("identifier", StringType()),
    StructField("timestamp", TimestampType()), StructField("retried", BooleanType())])


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _existing(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose paths match ``pattern``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that a finished write has marked, oldest first."""
    return [mark.rsplit("/", 1)[0] for mark in _existing(spark, f"{path}/version-*/_SUCCESS")]


#: Layers whose tables grow by appends.
APPENDED = ("raw", "monitoring")


class Lake:
    """Layered Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current(self, layer: str, name: str) -> str | None:
        """The folder of a table's latest complete version."""
        return next(reversed(self.versions(layer, name).values()), None)

    def _committed(self, pattern: str) -> list[str]:
        """Folders matching ``pattern`` whose batch, the end of their name, has a commit record."""
        written = _existing(self.spark, pattern)
        batches = {path.rsplit("/", 1)[1] for path in _existing(self.spark, f"{self.root}/commits/*")} if written else ()
        return [path for path in written if path.rsplit("-", 1)[1] in batches]

    def versions(self, layer: str, name: str) -> dict[int, str]:
        """The folder of each complete version of a table by its number, oldest first."""
        table = self.path(layer, name)
        complete = _complete_versions(self.spark, table) + self._committed(f"{table}/joint-version-*")
        return dict(sorted((int(path.rsplit("version-", 1)[1].split("-")[0]), path) for path in complete))

    def _next_version(self, layer: str, name: str, batch: str | None = None) -> str:
        """A new version's folder; one of a ``batch`` counts once that is committed."""
        number = max(self.versions(layer, name), default=0) + 1
        return f"{self.path(layer, name)}/{'joint-' if batch else ''}version-{number:020d}-{batch or uuid.uuid4().hex[:8]}"

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def read(self, layer: str, name: str, schema: StructType | None = None, version: int | None = None) -> DataFrame:
        """Scan a table's latest version, or the one with a number; before its first write, an empty table of ``schema``."""
        if version is not None:
            kept = self.versions(layer, name)
            if version not in kept:
                raise LookupError(f"{layer} table {name} has no version {version}, only {list(kept)}")
            return self._scan(layer, name, version)
        kept = self.versions(layer, name)
        if not kept:
            if schema is None:
                raise FileNotFoundError(self.path(layer, name))
            return self.spark.createDataFrame([], schema)
        return self._scan(layer, name, max(kept))

    def _scan(self, layer: str, name: str, version: int) -> DataFrame:
        """A version with all rows that were appended to it, in committed batches too."""
        return self.spark.read.option("mergeSchema", layer in APPENDED).parquet(
            self.versions(layer, name)[version], *self._committed(f"{self.path(layer, name)}/batch-{version}-*"))

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = (), **options) -> int:
        """Full refresh; returns the written row count, observed during the write.

        ``options`` are those of Parquet files, such as the size of their row groups.
        Rows of a partition are brought together first; Spark splits large ones.
        """
        obs = Observation(f"rows_{layer}_{name}")
        rows = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            rows = rows.hint("rebalance", *map(F.col, partition_by))
        rows.write.options(**options).partitionBy(*partition_by).parquet(self._next_version(layer, name))
        return int(obs.get["rows"])

    def append(self, df: DataFrame, layer: str, name: str) -> int:
        """Append rows; new columns widen the table.  Returns the appended count."""
        obs = Observation(f"appended_{layer}_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append") \
            .parquet(self.current(layer, name) or self._next_version(layer, name))
        return int(obs.get["rows"])

    def append_together(self, tables: dict[tuple[str, str], DataFrame],
                        refreshed: dict[tuple[str, str], DataFrame] | None = None) -> list[DataFrame]:
        """Append rows to several tables, by ``(layer, name)``, so that readers see all of them or none.

        Each table's rows are written apart; one commit record then makes them
        count. A job that stops before it has appended nothing and can run again.
        Tables in ``refreshed`` get a new version with the same commit record.
        Returns the written rows of each table, appended ones first.
        """
        batch = uuid.uuid4().hex
        written = []
        for (layer, name), rows in tables.items():
            if not self.exists(layer, name):
                self.overwrite(rows.limit(0), layer, name)
            written.append(f"{self.path(layer, name)}/batch-{max(self.versions(layer, name))}-{batch}")
            rows.write.parquet(written[-1])
        for (layer, name), rows in (refreshed or {}).items():
            written.append(self._next_version(layer, name, batch))
            rows.write.parquet(written[-1])
        record = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{batch}")
        record.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(record).close()
        return [self.spark.read.parquet(path) for path in written]

    # -- monitoring --------------------------------------------------------
    def log_run(self, pipeline: str, status: str, records: int | None = None,
                error: BaseException | str | None = None) -> None:
        """Append one audit row to ``monitoring/pipeline_runs``."""
        row = (pipeline, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), status,
               records, None if error is None else str(error))
        self.append(self.spark.createDataFrame([row], RUN_LOG_SCHEMA), "monitoring", "pipeline_runs")

    def run_log(self) -> DataFrame:
        return self.read("monitoring", "pipeline_runs", RUN_LOG_SCHEMA)

    def ledger(self) -> DataFrame:
        """The failure ledger as it stands: an entry is retried once any
        appended row for it says so."""
        rows = self.read("monitoring", "failed_scrapes", LEDGER_SCHEMA)
        return rows.groupBy("pipeline_name", "identifier", "timestamp") \
            .agg(F.max(F.coalesce("retried", F.lit(False))).alias("retried"))

    def append_ledger(self, entries: DataFrame) -> int:
        return self.append(entries.select(*LEDGER_SCHEMA.fieldNames()), "monitoring", "failed_scrapes")


def logged(lake: Lake, pipeline: str, run):
    """Run ``run()`` (returning a row count) and log SUCCESS, or FAILED and re-raise."""
    try:
        count = run()
    except Exception as exc:
        lake.log_run(pipeline, "FAILED", None, exc)
        raise
    lake.log_run(pipeline, "SUCCESS", count)
    return count

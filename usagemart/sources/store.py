"""A versioned table store on plain parquet folders.

Parquet has no MERGE and a table cannot be overwritten while it is being
read, so each run writes a new version of a table under
``<root>/<table>/run=<label>`` and later runs read the newest version whose
label sorts before their own.  Labels are fixed-width run stamps, so string
order is time order.  Rerunning a label overwrites only that version, which
makes every run idempotent and restartable; a failed write leaves only
Spark's hidden ``_temporary`` files, which readers ignore.

Where the store lives is the caller's choice.  ``work_dir`` finds a shared
folder from the session: ``spark.checkpoint.dir`` when set, otherwise the
SparkContext checkpoint folder, otherwise the SQL warehouse folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COLUMN = "run"


def work_dir(spark: SparkSession) -> str:
    """Shared scratch root for written tables, read from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under ``work_dir`` for one job run."""
    return f"{work_dir(spark)}/usagemart/{purpose}-{uuid.uuid4().hex[:12]}"


def run_label(stamp) -> str:
    """Version label for a run stamp (a datetime or ISO string)."""
    if isinstance(stamp, str):
        stamp = _dt.datetime.fromisoformat(stamp)
    return "r" + stamp.strftime("%Y%m%d%H%M%S")


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version_dir(self, table: str, label: str) -> str:
        return f"{self.table_dir(table)}/{RUN_COLUMN}={label}"

    def _versions(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.table_dir(table))
        except AnalysisException:
            return None

    def read_latest(self, table: str, before: str | None = None) -> DataFrame | None:
        """Newest version of ``table`` (label < ``before`` when given); None if there is none."""
        versions = self._versions(table)
        if versions is None:
            return None
        labels = versions.select(RUN_COLUMN).distinct()
        if before is not None:
            labels = labels.where(F.col(RUN_COLUMN) < before)
        newest = labels.agg(F.max(RUN_COLUMN)).first()[0]
        if newest is None:
            return None
        return self.read_version(table, newest)

    def read_version(self, table: str, label: str, schema=None) -> DataFrame:
        """One version; pass ``schema`` when the version may hold no rows (an empty partitioned write)."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.version_dir(table, label))

    def write(self, table: str, label: str, df: DataFrame, cluster_by: str | None = None) -> DataFrame:
        """Write ``df`` as version ``label`` of ``table`` and return it read back.

        ``cluster_by`` hash-partitions the output on that column and sorts each
        file by it: one shuffle with no sampling pass, each key in one file,
        and tight row-group statistics for lookups by key.
        """
        if cluster_by is not None:
            df = df.repartition(cluster_by).sortWithinPartitions(cluster_by)
        path = self.version_dir(table, label)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, table: str, label: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Add ``df`` as version ``label`` of an append-only table (one folder per run).

        ``partition_by`` splits the version into sub-folders by that column, so
        readers filtering on it list and read only the matching folders.
        """
        writer = df.write.mode("overwrite")
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.version_dir(table, label))

    def read_all(self, table: str, before: str | None = None) -> DataFrame | None:
        """Every version of an append-only table (labels < ``before`` when given), without the run column."""
        versions = self._versions(table)
        if versions is None:
            return None
        if before is not None:
            versions = versions.where(F.col(RUN_COLUMN) < before)
        return versions.drop(RUN_COLUMN)

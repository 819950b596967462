"""Reading the raw landings.

``read_source`` reads one landing with its declared schema, so a drifted file
fails loudly instead of silently changing types.  ``snapshot`` keeps the rows
of the newest extract; ``current_log`` keeps each query's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of a landing: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read landing ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def latest_extract_date(extracts: DataFrame):
    """Scalar subquery for the newest ``extract_date`` of an extract table."""
    return extracts.select(F.max("extract_date")).scalar()


def snapshot(extracts: DataFrame, keep_extract_date: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Rows of the newest extract, each identical row once.

    The max(extract_date) bound is a scalar subquery, which Spark pushes into
    the parquet scan, so a table partitioned by extract_date reads one extract.
    ``columns`` (which must include ``id``) projects before the de-duplication,
    so the scan reads only those columns; rows of one extract with the same id
    are copies, so this equals projecting afterwards.
    """
    rows = extracts.where(F.col("extract_date") == latest_extract_date(extracts))
    if columns is not None:
        rows = rows.select(*columns, *(["extract_date"] if keep_extract_date else []))
    rows = rows.distinct()
    return rows if keep_extract_date or columns is not None else rows.drop("extract_date")


def extract_at(extracts: DataFrame, extract_date, columns: list[str] | None = None) -> DataFrame:
    """Rows of one given extract, each identical row once (``columns`` as in ``snapshot``)."""
    rows = extracts.where(F.col("extract_date") == F.lit(extract_date))
    rows = rows.drop("extract_date") if columns is None else rows.select(*columns)
    return rows.distinct()


def extract_dates(extracts: DataFrame) -> list:
    """The distinct extract dates in ascending order (one value per nightly extract)."""
    return [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]


def version_order():
    """Order of query-log versions, newest first.

    A later ``changed_on`` wins (NULL lowest); ties go to the later ``extracted_at``.
    """
    return [F.col("changed_on").desc_nulls_last(), F.col("extracted_at").desc_nulls_last()]


def latest_versions(log: DataFrame, key: str = "id") -> DataFrame:
    """Keep each key's newest version (see ``version_order``); copies count once.

    Planned as a shuffle on the key with a sort; Spark adds a partial
    WindowGroupLimit before the shuffle, so most superseded versions are
    dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(*version_order())
    return log.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def first_batch_versions(log: DataFrame) -> DataFrame:
    """Per query id, its newest version among the rows of its first landing day.

    Adds ``_day``, the UTC landing day.  This is the version a daily batch
    load sees when it first meets the id.  One ranked window (landing day
    first, then the version order), so Spark keeps one row per id in each
    map task before the shuffle, however many versions a query has.
    """
    rows = log.where(F.col("id").isNotNull()).withColumn("_day", F.to_date("extracted_at"))
    w = Window.partitionBy("id").orderBy(F.col("_day").asc(), *version_order())
    return rows.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def current_log(log: DataFrame) -> DataFrame:
    """The current query log: one row per non-NULL query id, its newest version."""
    return latest_versions(log.where(F.col("id").isNotNull()))


def current_values(log: DataFrame, *columns) -> DataFrame:
    """Current versions of only the given columns or expressions.

    The expressions are evaluated on every version before the de-duplication
    shuffle, so a value derived from long SQL text (a flag, a hash) crosses the
    network instead of the text itself.
    """
    return current_log(log.select("id", "changed_on", "extracted_at", *columns))


class Sources:
    """Lazy access to the five landings under one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def users(self) -> DataFrame:
        return self.raw("bi_users")

    @property
    def databases(self) -> DataFrame:
        return self.raw("bi_databases")

    @property
    def datasets(self) -> DataFrame:
        return self.raw("bi_datasets")

    @property
    def charts(self) -> DataFrame:
        return self.raw("bi_charts")

    @property
    def query_log(self) -> DataFrame:
        return self.raw("bi_query_log")

    def current_log(self) -> DataFrame:
        return current_log(self.query_log)

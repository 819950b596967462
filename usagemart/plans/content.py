"""Upkeep of datasets and charts: what is broken, and what exists twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.functions import sqltext
from usagemart.sources.tables import Sources, snapshot


def last_seen(extracts: DataFrame, kind: str) -> DataFrame:
    """The newest extract that held each id, for joining on (kind, missing_id)."""
    return extracts.groupBy(F.col("id").alias("missing_id")).agg(F.max("extract_date").alias("last_seen")).withColumn("cause", F.lit(f"{kind} missing"))


def build_broken_charts(charts: DataFrame, datasets: DataFrame, databases: DataFrame, seen: DataFrame) -> DataFrame:
    """Charts on datasets whose dataset or database is gone; ``seen`` is the union of ``last_seen`` tables."""
    known = datasets.select(F.col("id").alias("_dataset"), "database_id").join(
        databases.select(F.col("id").alias("_database")), F.col("database_id") == F.col("_database"), "left")
    found = charts.where("datasource_type = 'table'").join(known, F.col("datasource_id") == F.col("_dataset"), "left")
    cause = (F.when(F.col("datasource_id").isNull(), "no dataset").when(F.col("_dataset").isNull(), "dataset missing")
             .when(F.col("_database").isNull(), "database missing"))
    broken = found.withColumn("cause", cause).where("cause is not null").withColumn(
        "missing_id", F.when(F.col("cause") == "dataset missing", F.col("datasource_id")).when(F.col("cause") == "database missing", F.col("database_id")))
    return broken.join(seen, ["cause", "missing_id"], "left").select(
        F.col("id").alias("chart_id"), F.col("slice_name").alias("chart_name"), F.col("created_by_fk").alias("owner_id"), "cause", "missing_id", "last_seen")


def broken_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charts that can't show data any more, why, and until when they could."""
    src = Sources(spark, source_dir)
    return build_broken_charts(
        snapshot(src.charts, columns=["id", "slice_name", "created_by_fk", "datasource_type", "datasource_id"]),
        snapshot(src.datasets, columns=["id", "database_id"]), snapshot(src.databases, columns=["id"]),
        last_seen(src.datasets, "dataset").unionByName(last_seen(src.databases, "database")))


def build_duplicate_datasets(datasets: DataFrame, charts: DataFrame) -> DataFrame:
    """Datasets that share a definition; the one with the most charts, then the least id, is to be kept.

    Definitions are compared as digests, so SQL texts don't cross the network.
    """
    virtual = F.col("sql").isNotNull()
    definition = F.struct(
        "database_id", F.lower("schema").alias("schema"), F.when(~virtual, F.lower("table_name")).alias("table"),
        F.when(virtual, sqltext.normalize_sql("sql")).alias("sql"), F.when(virtual, F.col("template_params")).alias("params"))
    digest = F.sha2(F.to_json(definition), 256)  # to_json leaves NULL fields out, which sets them apart from empty text
    used = charts.where("datasource_type = 'table'").groupBy(F.col("datasource_id").alias("id")).agg(F.count_distinct("id").alias("charts"))
    counted = datasets.select("id", "database_id", digest.alias("definition")).join(used, "id", "left").withColumn("charts", F.coalesce("charts", F.lit(0)).cast("long"))
    groups = counted.groupBy("definition").agg(
        F.count(F.lit(1)).alias("group_size"), F.max_by("id", F.struct("charts", -F.col("id"))).alias("keep_id")).where("group_size > 1")
    return counted.join(groups, "definition").select(
        F.col("id").alias("dataset_id"), "database_id", "keep_id", "group_size", "charts",
        F.when(F.col("id") == F.col("keep_id"), 0).otherwise(F.col("charts")).cast("long").alias("charts_to_move"))


def duplicate_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datasets that define the same data on one database, the one to keep, and the charts that would move to it."""
    src = Sources(spark, source_dir)
    return build_duplicate_datasets(
        snapshot(src.datasets, columns=["id", "database_id", "schema", "table_name", "sql", "template_params"]),
        snapshot(src.charts, columns=["id", "datasource_type", "datasource_id"]))

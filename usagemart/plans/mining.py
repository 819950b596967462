"""Query-log mining: which tables each query names, and what follows from that.

The extraction runs as native column expressions over the whole log on the
executors (see ``functions.sqltext``).  ``query_tables`` stores results once
per query and skips ids already mined, so a scheduler can run it after every
load; the reports below read its output joined to the current log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagemart.functions import sqltext
from usagemart.sources.store import TableStore, fresh_dir
from usagemart.sources.tables import Sources, current_values, snapshot

QUERY_TABLES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("sql", T.StringType(), True),
    T.StructField("tables", T.StringType(), True),
    T.StructField("validation", T.BooleanType(), True),
])

FAILED_STATUSES = ("failed", "timed_out")


def build_pending_queries(current: DataFrame, mined: DataFrame | None) -> DataFrame:
    """Current queries not yet mined, with cleaned text (banner removed, lower-cased).

    The anti join is NULL-safe, so a NULL id among the mined rows excludes nothing.
    """
    pending = current.select("id", sqltext.clean_sql("sql").alias("sql"))
    if mined is None:
        return pending
    done = mined.select(F.col("id").alias("_done"))
    return pending.join(done, pending["id"].eqNullSafe(done["_done"]), "left_anti")


def build_query_tables(pending: DataFrame) -> DataFrame:
    """Tables named by each pending query, with the validity flag, texts cut for storage.

    Validation runs on the full texts before they are cut to 65,000 characters.
    """
    named = pending.select("id", "sql", sqltext.referenced_tables("sql").alias("_tables"))
    return named.select(
        "id",
        sqltext.truncate_stored("sql").alias("sql"),
        sqltext.truncate_stored("_tables").alias("tables"),
        sqltext.names_in_text("_tables", "sql").alias("validation"),
    )


def mined_names(mined: DataFrame) -> DataFrame:
    """(id, table_name) for every name of every mined query; '' and unparsable rows give none."""
    return mined.select("id", F.explode(sqltext.split_names("tables")).alias("table_name"))


def run_query_tables(spark: SparkSession, current: DataFrame, store: TableStore, label: str) -> DataFrame:
    """Mine the queries the store has not seen and append them as run ``label``."""
    mined = store.read_all("query_tables", before=label)
    fresh = build_query_tables(build_pending_queries(current, mined)).to(QUERY_TABLES_SCHEMA)
    store.append("query_tables", label, fresh)
    return spark.read.schema(QUERY_TABLES_SCHEMA).parquet(store.table_dir("query_tables"))


def query_tables(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Mine every current query not yet in the store and return the stored table.

    Failed validations are recorded as ``validation = false`` and never stop the run.
    """
    store = TableStore(spark, store_root or fresh_dir(spark, "query_tables"))
    label = "r" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return run_query_tables(spark, Sources(spark, source_dir).current_log(), store, label).select(
        "id", "sql", "tables", "validation")


def pending_queries_from(current: DataFrame, mined: DataFrame | None) -> DataFrame:
    """Queries whose tables have not been mined yet, with their cleaned SQL."""
    return build_pending_queries(current, mined)


def _mined(spark: SparkSession, source_dir: str, current: DataFrame, mined_path: str | None) -> DataFrame:
    if mined_path is not None:
        return spark.read.schema(QUERY_TABLES_SCHEMA).parquet(mined_path)
    return build_query_tables(build_pending_queries(current, None))


def referenced_tables_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict extraction: (id, table_name, position) for whole identifiers after FROM / JOIN."""
    current = Sources(spark, source_dir).current_log()
    text = F.replace(F.col("sql"), F.lit(sqltext.EDITOR_BANNER), F.lit(""))
    return current.select("id", F.posexplode(sqltext.strict_names(text)).alias("_pos", "table_name")) \
        .select("id", "table_name", (F.col("_pos") + 1).cast("int").alias("position"))


def query_sql_features_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 11 feature flags of each current query's executed SQL, in strict mode."""
    log = Sources(spark, source_dir).query_log
    return current_values(log, *sqltext.feature_flags("executed_sql", strict=True)) \
        .select("id", *sqltext.FEATURE_FLAGS)


def build_dataset_lineage(datasets: DataFrame) -> DataFrame:
    names = sqltext.lineage_names(F.lower("sql"))
    return (datasets.where(F.col("sql").isNotNull())
            .select(F.col("id").alias("dataset_id"), F.posexplode(names).alias("_pos", "table_name"))
            .select("dataset_id", "table_name", (F.col("_pos") + 1).cast("int").alias("position")))


def dataset_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse tables named by the SQL of each SQL-backed dataset, in first-seen order."""
    return build_dataset_lineage(snapshot(Sources(spark, source_dir).datasets, columns=["id", "sql"]))


def build_chart_table_lineage(charts: DataFrame, datasets: DataFrame) -> DataFrame:
    physical = F.lower(F.when(F.col("schema").isNull(), F.col("table_name"))
                       .otherwise(F.concat(F.col("schema"), F.lit("."), F.col("table_name"))))
    ds = datasets.select(
        F.col("id").alias("_ds"),
        F.when(F.col("sql").isNull(), F.array(physical))
         .otherwise(sqltext.lineage_names(F.lower("sql")))
         .alias("_names"),
        F.when(F.col("sql").isNull(), F.lit("physical")).otherwise(F.lit("sql")).alias("via"),
    )
    linked = charts.where(F.col("datasource_type") == F.lit("table")) \
        .select(F.col("id").alias("chart_id"), "datasource_id") \
        .join(ds, F.col("datasource_id") == F.col("_ds"))
    return linked.select("chart_id", F.explode("_names").alias("table_name"), "via").distinct()


def chart_table_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each chart traced through its dataset to the warehouse tables it reads."""
    src = Sources(spark, source_dir)
    return build_chart_table_lineage(snapshot(src.charts, columns=["id", "datasource_type", "datasource_id"]),
                                     snapshot(src.datasets, columns=["id", "sql", "schema", "table_name"]))


def build_extraction_quality(current: DataFrame, mined: DataFrame) -> DataFrame:
    joined = current.select("id", "database_id").join(mined.select("id", "tables", "validation"), "id")
    return joined.groupBy("database_id").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count(F.when(~F.col("validation"), 1)).alias("failed_validation"),
        F.count(F.when(F.col("tables") == sqltext.INVALID_TABLES, 1)).alias("unparsable"),
        F.count(F.when(F.col("tables") == "", 1)).alias("no_tables"),
    ).withColumn("failed_share", F.col("failed_validation").cast("double") / F.col("queries"))


def extraction_quality_by_database(spark: SparkSession, source_dir: str, mined_path: str | None = None) -> DataFrame:
    """Per database: queries mined, failed validations, unparsable texts, texts naming no table."""
    current = Sources(spark, source_dir).current_log()
    return build_extraction_quality(current, _mined(spark, source_dir, current, mined_path))


def build_table_popularity(current: DataFrame, mined: DataFrame) -> DataFrame:
    from usagemart.functions.timefmt import to_local
    names = mined_names(mined).join(current.select("id", "user_id", "changed_on"), "id")
    return names.groupBy("table_name").agg(
        F.count_distinct("id").alias("queries"),
        F.count_distinct("user_id").alias("users"),
        to_local(F.min("changed_on")).alias("first_seen"),
        to_local(F.max("changed_on")).alias("last_seen"),
    )


def table_popularity(spark: SparkSession, source_dir: str, mined_path: str | None = None) -> DataFrame:
    """Per mined table name: queries and users that touched it, first and last seen."""
    current = Sources(spark, source_dir).current_log()
    return build_table_popularity(current, _mined(spark, source_dir, current, mined_path))


def build_table_usage_by_user(current: DataFrame, mined: DataFrame) -> DataFrame:
    names = mined_names(mined).join(current.select("id", "user_id", "status"), "id")
    return names.groupBy("user_id", "table_name").agg(
        F.count_distinct("id").alias("queries"),
        F.count_distinct(F.when(F.col("status").isin(*FAILED_STATUSES), F.col("id"))).alias("failed"),
    )


def table_usage_by_user(spark: SparkSession, source_dir: str, mined_path: str | None = None) -> DataFrame:
    """Queries per user and mined table name, with how many of them failed."""
    current = Sources(spark, source_dir).current_log()
    return build_table_usage_by_user(current, _mined(spark, source_dir, current, mined_path))


def build_table_cooccurrence(mined: DataFrame) -> DataFrame:
    """Queries naming both tables of each unordered pair.

    Pairs are generated per name rather than per query: each (query, name)
    row is its own task input after a shuffle, and pairs it with the names
    after it in the query's list.  A query that names thousands of tables is
    thus spread over many tasks instead of building all its pairs in one.
    """
    per_name = mined.select("id", F.array_distinct(sqltext.split_names("tables")).alias("_names")) \
        .where(F.size("_names") > 1) \
        .select("id", "_names", F.posexplode("_names").alias("_pos", "table_a"))
    spread = per_name.repartition("id", "_pos")
    pairs = spread.select(
        "id", "table_a",
        F.explode(F.slice("_names", F.col("_pos") + 2, F.greatest(F.size("_names") - F.col("_pos") - 1, F.lit(0))))
         .alias("table_b"))
    ordered = pairs.select("id", F.least("table_a", "table_b").alias("table_a"),
                           F.greatest("table_a", "table_b").alias("table_b"))
    return ordered.groupBy("table_a", "table_b").agg(F.count(F.lit(1)).alias("queries"))


def table_cooccurrence(spark: SparkSession, source_dir: str, mined_path: str | None = None) -> DataFrame:
    """For each pair of mined table names, the number of queries that name both."""
    current = Sources(spark, source_dir).current_log()
    return build_table_cooccurrence(_mined(spark, source_dir, current, mined_path))


def build_top_tables_per_database(current: DataFrame, mined: DataFrame, k: int = 10) -> DataFrame:
    names = mined_names(mined).join(current.where(F.col("database_id").isNotNull()).select("id", "database_id"), "id")
    counts = names.groupBy("database_id", "table_name").agg(F.count_distinct("id").alias("queries"))
    w = Window.partitionBy("database_id").orderBy(F.col("queries").desc(), F.col("table_name").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("database_id", F.col("rank").cast("int").alias("rank"), "table_name", "queries")


def top_tables_per_database(spark: SparkSession, source_dir: str, mined_path: str | None = None) -> DataFrame:
    """The ten most queried mined table names on each database."""
    current = Sources(spark, source_dir).current_log()
    return build_top_tables_per_database(current, _mined(spark, source_dir, current, mined_path))


def build_dataset_table_usage(datasets: DataFrame, current: DataFrame) -> DataFrame:
    physical = F.lower(F.when(F.col("schema").isNull(), F.col("table_name"))
                       .otherwise(F.concat(F.col("schema"), F.lit("."), F.col("table_name"))))
    names = F.when(F.col("sql").isNull(), F.array(physical)).otherwise(sqltext.lineage_names(F.lower("sql")))
    saved = datasets.select("id", "database_id", F.col("sql").isNotNull().alias("_has_sql"), F.explode(names).alias("table_name")) \
        .groupBy("database_id", "table_name").agg(
            F.count_distinct("id").alias("datasets"),
            F.count_distinct(F.when(F.col("_has_sql"), F.col("id"))).alias("sql_datasets"))
    # user and database travel with the names, so the log is read and shuffled once
    named = current.select("id", "database_id", "user_id", sqltext.clean_sql("sql").alias("sql")) \
        .select("id", "database_id", "user_id", sqltext.referenced_tables("sql").alias("tables")) \
        .select("id", "database_id", "user_id", sqltext.truncate_stored("tables").alias("tables"))
    queried = named.select("id", "database_id", "user_id", F.explode(sqltext.split_names("tables")).alias("table_name")) \
        .groupBy("database_id", "table_name").agg(
            F.count_distinct("id").alias("queries"), F.count_distinct("user_id").alias("users"))
    return saved.join(queried, ["database_id", "table_name"]).select(
        "database_id", "table_name", "datasets", "sql_datasets", "queries", "users")


def dataset_table_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse tables read both by saved datasets and by ad-hoc SQL, with what depends on each.

    Changing such a table breaks charts and people's own queries alike.  A
    table is a name within one database; names match only as a whole.
    """
    src = Sources(spark, source_dir)
    return build_dataset_table_usage(
        snapshot(src.datasets, columns=["id", "database_id", "sql", "schema", "table_name"]), src.current_log())

"""The two facts: query executions and charts.

Facts carry dimension keys (0 for a NULL or unmatched reference; soft-deleted
members still match) and measures.  Dimension sides are joined as plain
DataFrames: Spark's adaptive execution broadcasts the ones whose measured
size is small (databases, usually users) and sort-merge joins the ones as
large as the fact (queries, charts), splitting skewed keys at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.functions.timefmt import (half_up_mean, 
    DEFAULT_RUN_TS, run_stamp, to_local, elapsed_seconds_decimal, noon_stamp)
from usagemart.operators.incremental import unseen
from usagemart.operators.keys import lookup_key
from usagemart.plans import dimensions as dims
from usagemart.plans.common import replace_table
from usagemart.plans.staging import build_stage_queries
from usagemart.sources.batches import landed_batches, landing_stamp
from usagemart.sources.commits import CommittedTables, Load
from usagemart.sources.store import TableStore, fresh_dir, run_label
from usagemart.sources.tables import Sources, snapshot, current_log, extract_at, extract_dates, first_batch_versions

FACT_QUERIES = ["sk_executed_date", "sk_time", "sk_superset_user", "sk_superset_database",
                "sk_superset_query_details", "total_rows", "average_rows", "average_execution_time",
                "executions", "updated_at"]
FACT_CHARTS = ["sk_created_date", "sk_created_time", "sk_changed_date", "sk_changed_time",
               "sk_created_by_superset_user", "sk_changed_by_superset_user", "sk_superset_database",
               "sk_superset_dataset_details", "sk_superset_chart_type", "sk_superset_chart_details",
               "count_of_charts", "updated_at"]
_QUERY_KEYS = FACT_QUERIES[:5]
# Chart columns the chart fact reads.
CHART_FACT_SOURCE_COLUMNS = ["id", "viz_type", "datasource_id", "created_by_fk", "changed_by_fk", "created_on",
                             "changed_on"]


def minute_keys(df: DataFrame, local_ts: str, time_dim: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the time dimension's key for the 'HH:mm' of ``local_ts``; 0 when NULL.

    The time dimension has 1,440 rows, so it is always broadcast.
    """
    label = F.format_string("%02d:%02d", F.hour(local_ts), F.minute(local_ts))
    side = F.broadcast(time_dim.select(F.col("nk_time").alias("_nk_time"), F.col("sk_time").alias("_sk_time")))
    joined = df.withColumn("_label", F.when(F.col(local_ts).isNotNull(), label)) \
        .join(side, F.col("_label") == F.col("_nk_time"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_sk_time"), F.lit(0)).cast("bigint")) \
        .drop("_label", "_nk_time", "_sk_time")


def query_fact_rows(staged: DataFrame, users_dim: DataFrame, databases_dim: DataFrame,
                    query_dim: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One keyed row per staged query (``changed_on`` already local), before grouping."""
    base = staged.select(
        F.to_date("changed_on").alias("sk_executed_date"), F.col("changed_on").alias("_local"),
        "user_id", "database_id", "id", "rows", *keep,
        elapsed_seconds_decimal("start_running_time", "end_time").alias("_seconds"),
    )
    base = minute_keys(base, "_local", dims.time_dimension(staged.sparkSession), "sk_time").drop("_local")
    base = lookup_key(base, "user_id", users_dim, "nk_superset_user", "sk_superset_user", "sk_superset_user")
    base = lookup_key(base, "database_id", databases_dim, "nk_superset_database", "sk_superset_database",
                      "sk_superset_database")
    base = lookup_key(base, "id", query_dim, "nk_superset_query_details", "sk_superset_query_details",
                      "sk_superset_query_details")
    return base


def query_measures() -> list[Column]:
    return [
        F.sum("rows").alias("total_rows"),
        F.expr("sum(`rows`) div nullif(count(`rows`), 0)").alias("average_rows"),
        half_up_mean("_seconds").alias("average_execution_time"),
        F.count(F.lit(1)).alias("executions"),
    ]


def build_fact_queries(staged: DataFrame, users_dim: DataFrame, databases_dim: DataFrame,
                       query_dim: DataFrame, stamp: Column) -> DataFrame:
    """Rows, run time and executions per local date, minute, user, database and query."""
    rows = query_fact_rows(staged, users_dim, databases_dim, query_dim)
    return rows.groupBy(*_QUERY_KEYS).agg(*query_measures()).withColumn("updated_at", stamp).select(*FACT_QUERIES)


def build_fact_charts(charts: DataFrame, datasets: DataFrame, users_dim: DataFrame, databases_dim: DataFrame,
                      datasets_dim: DataFrame, charts_dim: DataFrame, types_dim: DataFrame,
                      stamp: Column) -> DataFrame:
    """One row per chart with its date, minute, user, database, dataset, type and chart keys.

    ``charts`` and ``datasets`` are raw extract rows (UTC).  The database is
    the one of the dataset row whose id equals ``datasource_id``.
    """
    created, changed = to_local("created_on"), to_local("changed_on")
    base = charts.select(
        "id", "viz_type", "datasource_id", "created_by_fk", "changed_by_fk",
        F.to_date(created).alias("sk_created_date"), created.alias("_created"),
        F.to_date(changed).alias("sk_changed_date"), changed.alias("_changed"),
    )
    time_dim = dims.time_dimension(charts.sparkSession)
    base = minute_keys(base, "_created", time_dim, "sk_created_time")
    base = minute_keys(base, "_changed", time_dim, "sk_changed_time").drop("_created", "_changed")
    ds = datasets.select(F.col("id").alias("_ds_id"), F.col("database_id").alias("_ds_database"))
    base = base.join(ds, F.col("datasource_id") == F.col("_ds_id"), "left")
    base = lookup_key(base, "created_by_fk", users_dim, "nk_superset_user", "sk_superset_user",
                      "sk_created_by_superset_user")
    base = lookup_key(base, "changed_by_fk", users_dim, "nk_superset_user", "sk_superset_user",
                      "sk_changed_by_superset_user")
    base = lookup_key(base, "_ds_database", databases_dim, "nk_superset_database", "sk_superset_database",
                      "sk_superset_database")
    base = lookup_key(base, "datasource_id", datasets_dim, "nk_superset_dataset_details",
                      "sk_superset_dataset_details", "sk_superset_dataset_details")
    base = lookup_key(base, "viz_type", types_dim, "nk_superset_chart_type", "sk_superset_chart_type",
                      "sk_superset_chart_type")
    base = lookup_key(base, "id", charts_dim, "nk_superset_chart_details", "sk_superset_chart_details",
                      "sk_superset_chart_details")
    return base.withColumn("count_of_charts", F.lit(1).cast("bigint")).withColumn("updated_at", stamp) \
        .select(*FACT_CHARTS)


def unseen_rows(rows: DataFrame, fact: DataFrame | None, key: str) -> DataFrame:
    """Rows whose detail key has no fact row yet (NULL-safe anti join)."""
    return unseen(rows, fact, key)


# Jobs -------------------------------------------------------------------------


def fact_queries(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, store_root: str | None = None) -> DataFrame:
    """First load of the query fact: stage the log, store the dimensions, then append the fact."""
    src = Sources(spark, source_dir)
    store = TableStore(spark, store_root or fresh_dir(spark, "fact_queries"))
    label, stamp = run_label(run_ts), run_stamp(run_ts)
    current = current_log(src.query_log)
    users = store.write("dim_user", label,
                        dims.build_first_load("dim_user", dims.dimension_snapshot(src, "dim_user"), stamp),
                        "nk_superset_user")
    databases = store.write("dim_database", label,
                            dims.build_first_load("dim_database", dims.dimension_snapshot(src, "dim_database"), stamp),
                            "nk_superset_database")
    queries = store.write("dim_query", label,
                          dims.build_dim_query_from_members(dims.current_query_members(src.query_log), stamp),
                          "nk_superset_query_details")
    fact = build_fact_queries(build_stage_queries(current, stamp), users, databases, queries, stamp)
    store.append("fact_queries", label, fact)
    return store.read_all("fact_queries")


def append_landed_facts(load: Load, batch: DataFrame, users: DataFrame, databases: DataFrame) -> DataFrame:
    """Add a fact row for each query that is new among landed rows; returns only these.

    The row comes from the query's newest version of its first landing day and
    is never revised.  Dimension and fact are stored together, so a query that
    is new to one is new to the other.
    """
    members = dims.append_landed_queries(load, batch)
    chosen = first_batch_versions(batch).join(members.select(F.col("nk_superset_query_details").alias("id")), "id", "left_semi")
    staged = chosen.select("id", "user_id", "database_id", "rows", "start_running_time", "end_time", "_day", to_local("changed_on").alias("changed_on"))
    rows = query_fact_rows(staged, users, databases, members, keep=("_day",))
    return load.append("fact_queries", rows.select(
        *_QUERY_KEYS, F.col("rows").alias("total_rows"), F.col("rows").alias("average_rows"), F.col("_seconds").alias("average_execution_time"),
        F.lit(1).cast("bigint").alias("executions"), landing_stamp("_day").alias("updated_at")))


def fact_queries_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The query fact, extended by the queries that have landed since the last load of ``root``."""
    src, tables, stamp = Sources(spark, source_dir), CommittedTables(spark, root or fresh_dir(spark, "fact_queries_incremental")), run_stamp(DEFAULT_RUN_TS)
    users, databases = (replace_table(spark, dims.build_first_load(name, dims.dimension_snapshot(src, name), stamp), None, name)
                        for name in ("dim_user", "dim_database"))
    for load, batch in landed_batches(tables, src.query_log):
        append_landed_facts(load, batch, users, databases)
    return tables.read("fact_queries")


def fact_charts(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, store_root: str | None = None) -> DataFrame:
    """First load of the chart fact: store the five dimensions, then append the fact."""
    src = Sources(spark, source_dir)
    store = TableStore(spark, store_root or fresh_dir(spark, "fact_charts"))
    label, stamp = run_label(run_ts), run_stamp(run_ts)
    charts = snapshot(src.charts, columns=CHART_FACT_SOURCE_COLUMNS)
    datasets = snapshot(src.datasets, columns=["id", "database_id"])
    stored = {}
    for name, (_, _, nk, _, _, _) in dims.MUTABLE_DIMENSIONS.items():
        stored[name] = store.write(name, label, dims.build_first_load(name, dims.dimension_snapshot(src, name), stamp), nk)
    types = dims.dim_chart_type(spark, source_dir, store_root=store.root)
    fact = build_fact_charts(charts, datasets, stored["dim_user"], stored["dim_database"],
                             stored["dim_dataset"], stored["dim_chart"],
                             types, stamp)
    store.append("fact_charts", label, fact)
    return store.read_all("fact_charts")


def chart_fact_run(store: TableStore, src: Sources, day: _dt.date, labels: DataFrame) -> None:
    """One nightly chart run: sync the dimensions, then append rows for charts not yet in the fact."""
    stamp_ts = noon_stamp(day)
    label, stamp = run_label(stamp_ts), run_stamp(stamp_ts)
    current = {}
    for name in dims.MUTABLE_DIMENSIONS:
        current[name] = dims.sync_run(store, name, dims.dimension_extract(src, name, day), stamp_ts)
    charts = extract_at(src.charts, day, columns=CHART_FACT_SOURCE_COLUMNS)
    types = dims.chart_type_run(store, charts, labels, stamp_ts)
    rows = build_fact_charts(charts, extract_at(src.datasets, day, columns=["id", "database_id"]), current["dim_user"],
                             current["dim_database"], current["dim_dataset"],
                             current["dim_chart"], types, stamp)
    store.append("fact_charts", label,
                 unseen_rows(rows, store.read_all("fact_charts", before=label), "sk_superset_chart_details"))


def fact_charts_incremental(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The chart fact after every nightly extract, oldest first, appending only unseen charts."""
    src = Sources(spark, source_dir)
    store = TableStore(spark, store_root or fresh_dir(spark, "fact_charts_incremental"))
    labels = dims.chart_type_labels(spark)
    for day in extract_dates(src.charts):
        chart_fact_run(store, src, day, labels)
    return store.read_all("fact_charts")

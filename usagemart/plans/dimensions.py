"""The six dimensions of the warehouse.

Four are mutable (user, database, dataset, chart) and kept by
``operators.dimension.sync``; two are insert-only (chart type, query) and
grown by ``operators.dimension.extend``.  Member builders turn a snapshot or
the current log into one row per natural key with the dimension's attributes;
the jobs replay the nightly runs and write each run's dimension to a
versioned table store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.functions import sqltext
from usagemart.functions.timefmt import DEFAULT_RUN_TS, run_stamp, to_local, noon_stamp
from usagemart.operators import dimension as dim
from usagemart.operators.incremental import unseen
from usagemart.operators.keys import dense_keys, max_key
from usagemart.plans.common import replace_table
from usagemart.sources.batches import landed_batches, landing_stamp
from usagemart.sources.commits import CommittedTables, Load
from usagemart.sources.store import TableStore, fresh_dir, run_label
from usagemart.sources.tables import (
    Sources, snapshot, current_values, extract_at, extract_dates, first_batch_versions)

USER_DIM = ["sk_superset_user", "nk_superset_user", "is_deleted", "created_on", "user_email",
            "full_name", "username", "updated_at", "is_active"]
USER_TRACKED = ["created_on", "user_email", "username", "full_name"]

DATABASE_DIM = ["sk_superset_database", "nk_superset_database", "database_name", "is_deleted",
                "allow_run_async", "cache_timeout", "configuration_method", "is_available_on_sqllab",
                "sqlalchemy_uri", "default_schema_for_ctas", "created_on", "updated_at"]
DATABASE_TRACKED = ["database_name", "allow_run_async", "cache_timeout", "configuration_method",
                    "is_available_on_sqllab", "sqlalchemy_uri", "default_schema_for_ctas"]

ALL_DATASET_FLAGS = list(sqltext.FEATURE_FLAGS) + list(sqltext.TEMPLATE_FLAGS)
DATASET_DIM = (["sk_superset_dataset_details", "nk_superset_dataset_details", "dataset_type",
                "dataset_name", "dataset_schema"] + ALL_DATASET_FLAGS
               + ["is_deleted", "last_modification_on", "updated_at"])
DATASET_TRACKED = ["dataset_type", "dataset_name", "dataset_schema"] + ALL_DATASET_FLAGS + ["last_modification_on"]

CHART_DIM = ["sk_superset_chart_details", "nk_superset_chart_details", "chart_name",
             "chart_description", "is_deleted", "updated_at"]
CHART_TRACKED = ["chart_name", "chart_description"]

CHART_TYPE_DIM = ["sk_superset_chart_type", "nk_superset_chart_type", "chart_type_name", "updated_at"]

QUERY_DIM = (["sk_superset_query_details", "nk_superset_query_details"] + list(sqltext.FEATURE_FLAGS)
             + ["limiting_factor", "limit", "has_succeeded", "error_message", "updated_at"])

# Display names of chart type codes, as the BI tool labels them.  Codes not
# listed here are shown as the code itself.
CHART_TYPE_LABELS = {
    "bar": "Time-series Bar Chart",
    "big_number": "Big Number with trendline",
    "big_number_total": "Big Number",
    "cal_heatmap": "Calendar Heatmap ",
    "country_map": "Country Map",
    "deck_arc": "deck.gl Arc",
    "dist_bar": "Bar Chart",
    "echarts_area": "Area Chart",
    "echarts_timeseries": "Time-series Chart",
    "echarts_timeseries_bar": "Time-series Bar v2",
    "echarts_timeseries_line": "Time-series Line v2",
    "echarts_timeseries_smooth": "Time-series Smooth",
    "filter_box": "Filter Box",
    "funnel": "Funnel Chart",
    "gauge_chart": "Gauge Chart",
    "histogram": "Histogram Chart",
    "line": "Line Chart",
    "mixed_timeseries": "Mixed Time Series",
    "partition": "Partition Chart",
    "pie": "Pie Chart",
    "pivot_table": "Pivot Table",
    "pivot_table_v2": "Pivot Table v2",
    "sunburst": "Sunburst Chart",
    "table": "Table",
    "time_table": "Time Table",
    "treemap": "Treemap Chart",
    "word_cloud": "Word Cloud",
}


def chart_type_labels(spark: SparkSession) -> DataFrame:
    """The code-to-label table (27 rows, so it is always broadcast)."""
    return spark.createDataFrame(sorted(CHART_TYPE_LABELS.items()), "code string, label string")


def label_codes(df: DataFrame, code_col: str, labels: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the code's display label, or the code when unlisted."""
    side = F.broadcast(labels.select(F.col("code").alias("_code"), F.col("label").alias("_label")))
    return (df.join(side, F.col(code_col) == F.col("_code"), "left")
            .withColumn(out_col, F.coalesce(F.col("_label"), F.col(code_col))).drop("_code", "_label"))


def time_dimension(spark: SparkSession) -> DataFrame:
    """Minute-of-day dimension: sk_time 1..1440 for nk_time '00:00'..'23:59' (0 is unknown)."""
    k = F.col("id")
    return spark.range(1440).select(
        (k + 1).alias("sk_time"),
        F.format_string("%02d:%02d", (k / 60).cast("int"), (k % 60).cast("int")).alias("nk_time"))


# Members ----------------------------------------------------------------------


def user_members(users: DataFrame) -> DataFrame:
    """One row per user id of a raw extract: localized created_on, full name, email."""
    return users.select(
        F.col("id").alias("nk_superset_user"),
        to_local("created_on").alias("created_on"),
        F.col("email").alias("user_email"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "username",
        F.col("active").alias("is_active"),
    )


def database_members(databases: DataFrame) -> DataFrame:
    return databases.select(
        F.col("id").alias("nk_superset_database"), "database_name", "allow_run_async", "cache_timeout",
        "configuration_method", F.col("expose_in_sqllab").alias("is_available_on_sqllab"),
        "sqlalchemy_uri", F.col("force_ctas_schema").alias("default_schema_for_ctas"),
        to_local("created_on").alias("created_on"),
    )


def dataset_members(datasets: DataFrame) -> DataFrame:
    """Dataset attributes with the 13 flags on the dataset's SQL as given (case-sensitive)."""
    return datasets.select(
        F.col("id").alias("nk_superset_dataset_details"),
        F.when(F.col("is_sqllab_view"), F.lit("Virtual")).otherwise(F.lit("Physical")).alias("dataset_type"),
        F.col("table_name").alias("dataset_name"),
        F.col("schema").alias("dataset_schema"),
        *sqltext.feature_flags("sql"),
        *sqltext.template_flags("sql"),
        to_local("changed_on").alias("last_modification_on"),
    )


def chart_members(charts: DataFrame) -> DataFrame:
    return charts.select(F.col("id").alias("nk_superset_chart_details"),
                         F.col("slice_name").alias("chart_name"),
                         F.col("description").alias("chart_description"))


def query_member_columns() -> list[Column]:
    """Query attributes: 11 flags on the lower-cased executed SQL, limit, success, error."""
    return [
        F.col("id").alias("nk_superset_query_details"),
        *sqltext.feature_flags(F.lower("executed_sql")),
        F.col("limiting_factor"), F.col("limit"),
        F.coalesce(F.col("status") == F.lit("success"), F.lit(False)).alias("has_succeeded"),
        F.col("error_message"),
    ]


def query_members(queries: DataFrame) -> DataFrame:
    return queries.select(*query_member_columns())


# name -> (source table, members builder, natural key, surrogate key, tracked columns, output columns)
MUTABLE_DIMENSIONS = {
    "dim_user": ("bi_users", user_members, "nk_superset_user", "sk_superset_user", USER_TRACKED, USER_DIM),
    "dim_database": ("bi_databases", database_members, "nk_superset_database", "sk_superset_database",
                     DATABASE_TRACKED, DATABASE_DIM),
    "dim_dataset": ("bi_datasets", dataset_members, "nk_superset_dataset_details", "sk_superset_dataset_details",
                    DATASET_TRACKED, DATASET_DIM),
    "dim_chart": ("bi_charts", chart_members, "nk_superset_chart_details", "sk_superset_chart_details",
                  CHART_TRACKED, CHART_DIM),
}


# Source columns each mutable dimension reads from its extract.
SOURCE_COLUMNS = {
    "dim_user": ["id", "created_on", "email", "first_name", "last_name", "username", "active"],
    "dim_database": ["id", "database_name", "allow_run_async", "cache_timeout", "configuration_method",
                     "expose_in_sqllab", "sqlalchemy_uri", "force_ctas_schema", "created_on"],
    "dim_dataset": ["id", "is_sqllab_view", "table_name", "schema", "sql", "changed_on"],
    "dim_chart": ["id", "slice_name", "description"],
}


def dimension_snapshot(src: Sources, name: str) -> DataFrame:
    """The newest extract of a dimension's source table, only the columns it reads."""
    return snapshot(src.raw(MUTABLE_DIMENSIONS[name][0]), columns=SOURCE_COLUMNS[name])


def dimension_extract(src: Sources, name: str, day) -> DataFrame:
    """One extract of a dimension's source table, only the columns it reads."""
    return extract_at(src.raw(MUTABLE_DIMENSIONS[name][0]), day, columns=SOURCE_COLUMNS[name])


def build_first_load(name: str, extract_rows: DataFrame, stamp: Column) -> DataFrame:
    """First load of mutable dimension ``name`` from one extract's rows."""
    _, members, nk, sk, _, columns = MUTABLE_DIMENSIONS[name]
    return dim.first_load(members(extract_rows), nk, sk, stamp, columns)


def build_sync(name: str, existing: DataFrame | None, extract_rows: DataFrame, stamp: Column, changes_only: bool = False) -> DataFrame:
    """Next state of mutable dimension ``name`` after one extract, or only its changed rows."""
    _, members, nk, sk, tracked, columns = MUTABLE_DIMENSIONS[name]
    return dim.sync(existing, members(extract_rows), nk, sk, tracked, stamp, columns, changes_only)


def build_chart_type_rows(existing: DataFrame | None, charts_extract: DataFrame, labels: DataFrame,
                          stamp: Column) -> DataFrame:
    """Chart type codes of one extract not yet stored, keyed and labelled."""
    codes = (charts_extract.where(F.col("viz_type").isNotNull())
             .select(F.col("viz_type").alias("nk_superset_chart_type")).distinct())
    labelled = label_codes(codes, "nk_superset_chart_type", labels, "chart_type_name")
    return dim.extend(existing, labelled, "nk_superset_chart_type", "sk_superset_chart_type", stamp, CHART_TYPE_DIM)


def build_query_dim_rows(existing: DataFrame | None, batch_versions: DataFrame, stamp: Column) -> DataFrame:
    """Rows to append to the insert-only query dimension for one batch (its newest version per id)."""
    return dim.extend(existing, query_members(batch_versions), "nk_superset_query_details",
                      "sk_superset_query_details", stamp, QUERY_DIM)


def extended(near: DataFrame | None, stored: DataFrame | None, staged: DataFrame, stamp: Column) -> DataFrame:
    """Rows for the queries of ``staged`` that are new to the query dimension.

    ``near`` is the part of the dimension ``stored`` that can hold them; keys
    continue after the greatest one of the whole.
    """
    nk, sk = "nk_superset_query_details", "sk_superset_query_details"
    fresh = unseen(query_members(staged), near, nk)
    return dense_keys(fresh, nk, sk, offset=max_key(stored, sk)).withColumn("updated_at", stamp).select(*QUERY_DIM)


def build_dim_query(current: DataFrame, stamp: Column) -> DataFrame:
    """Query dimension from the current log: dense keys in id order."""
    return build_dim_query_from_members(query_members(current), stamp)


def build_dim_query_from_members(members: DataFrame, stamp: Column) -> DataFrame:
    keyed = dense_keys(members, "nk_superset_query_details", "sk_superset_query_details")
    return keyed.withColumn("updated_at", stamp).select(*QUERY_DIM)


def current_query_members(log: DataFrame) -> DataFrame:
    """Query members of the current log, with flags computed before the de-duplication shuffle."""
    return current_values(log, *query_member_columns()).drop("id", "changed_on", "extracted_at")


def build_dim_query_backfill(log: DataFrame, near: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """The rows that daily landing batches of ``log`` add to the insert-only query dimension, in one pass.

    A query enters the dimension in the batch (UTC landing day) of its first
    landed row, with its newest version within that batch, and is never
    changed afterwards.  Keys continue after those of ``stored``, batch after
    batch and by id within a batch.  ``near`` is the part of ``stored`` that
    can hold the queries of ``log``.  The stamp is the New York time of the end
    of the landing day.
    """
    nk, sk = "nk_superset_query_details", "sk_superset_query_details"
    members = unseen(first_batch_versions(log).select(*query_member_columns(), "_day"), near, nk)
    return dense_keys(members, ["_day", nk], sk, offset=max_key(stored, sk)).withColumn("updated_at", landing_stamp("_day")).select(*QUERY_DIM)


def append_landed_queries(load: Load, batch: DataFrame) -> DataFrame:
    """Add the new queries among landed rows to the stored query dimension; returns only their rows."""
    near = load.read_near("dim_query", batch.select("id"))
    return load.append("dim_query", build_dim_query_backfill(batch, near, load.read("dim_query")), "nk_superset_query_details")


# Jobs -------------------------------------------------------------------------


def _first_load_job(name: str):
    def job(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
        nk = MUTABLE_DIMENSIONS[name][2]
        df = build_first_load(name, dimension_snapshot(Sources(spark, source_dir), name), run_stamp(run_ts))
        return replace_table(spark, df, target, name, cluster_by=nk)
    return job


def dim_user_first_load(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the user dimension with a first load from the newest user extract."""
    return _first_load_job("dim_user")(spark, source_dir, run_ts, target)


def dim_database_first_load(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the database dimension with a first load from the newest extract."""
    return _first_load_job("dim_database")(spark, source_dir, run_ts, target)


def dim_dataset_first_load(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the dataset dimension with a first load from the newest extract."""
    return _first_load_job("dim_dataset")(spark, source_dir, run_ts, target)


def dim_chart_first_load(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the chart dimension with a first load from the newest extract."""
    return _first_load_job("dim_chart")(spark, source_dir, run_ts, target)


def sync_run(store: TableStore, name: str, extract_rows: DataFrame, stamp_ts: _dt.datetime) -> DataFrame:
    """One nightly sync of dimension ``name``: read the previous version, write the next."""
    label = run_label(stamp_ts)
    previous = store.read_latest(name, before=label)
    nk = MUTABLE_DIMENSIONS[name][2]
    return store.write(name, label, build_sync(name, previous, extract_rows, run_stamp(stamp_ts)), cluster_by=nk)


def replay_sync(spark: SparkSession, source_dir: str, name: str, store_root: str | None = None) -> DataFrame:
    """Replay the nightly syncs of dimension ``name`` over every extract, oldest first.

    The run for extract date d is stamped d 12:00 UTC.  Each run reads the
    dimension the previous run wrote, so lineage stays one run long.
    """
    store = TableStore(spark, store_root or fresh_dir(spark, name))
    src = Sources(spark, source_dir)
    result = None
    for day in extract_dates(src.raw(MUTABLE_DIMENSIONS[name][0])):
        result = sync_run(store, name, dimension_extract(src, name, day), noon_stamp(day))
    return result


def dim_user_sync(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The user dimension after syncing every nightly extract in order."""
    return replay_sync(spark, source_dir, "dim_user", store_root)


def dim_database_sync(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The database dimension after syncing every nightly extract in order."""
    return replay_sync(spark, source_dir, "dim_database", store_root)


def dim_dataset_sync(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The dataset dimension after syncing every nightly extract in order."""
    return replay_sync(spark, source_dir, "dim_dataset", store_root)


def dim_chart_sync(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The chart dimension after syncing every nightly extract in order."""
    return replay_sync(spark, source_dir, "dim_chart", store_root)


def chart_type_run(store: TableStore, charts_extract: DataFrame, labels: DataFrame, stamp_ts: _dt.datetime) -> DataFrame:
    """One run of the chart-type dimension: append codes not yet stored."""
    label = run_label(stamp_ts)
    existing = store.read_all("dim_chart_type", before=label)
    store.append("dim_chart_type", label,
                 build_chart_type_rows(existing, charts_extract, labels, run_stamp(stamp_ts)))
    return store.read_all("dim_chart_type")


def dim_chart_type(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The insert-only chart-type dimension after every extract, oldest first."""
    store = TableStore(spark, store_root or fresh_dir(spark, "dim_chart_type"))
    charts = Sources(spark, source_dir).charts
    labels = chart_type_labels(spark)
    result = None
    for day in extract_dates(charts):
        result = chart_type_run(store, extract_at(charts, day, columns=["id", "viz_type"]), labels, noon_stamp(day))
    return result


def dim_query(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the query dimension from the current log."""
    df = build_dim_query_from_members(current_query_members(Sources(spark, source_dir).query_log), run_stamp(run_ts))
    return replace_table(spark, df, target, "dim_query", cluster_by="nk_superset_query_details")


def dim_query_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The insert-only query dimension, extended by what has landed since the last load of ``root``."""
    tables = CommittedTables(spark, root or fresh_dir(spark, "dim_query_incremental"))
    for load, batch in landed_batches(tables, Sources(spark, source_dir).query_log):
        append_landed_queries(load, batch)
    return tables.read("dim_query")

"""Staging: the newest extracts and the current query log, lightly transformed.

Staged tables keep the source's column names and values, localize the
timestamps the marts use to New York time, and carry ``dw_loaded_at``, the
run's stamp.  The query log is staged as one current row per query id with
cleaned, lower-cased SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.functions.sqltext import clean_sql
from usagemart.functions.timefmt import DEFAULT_RUN_TS, run_stamp, to_local, day_start_stamp
from usagemart.plans.common import replace_table
from usagemart.sources.batches import landed_batches, landing_stamp
from usagemart.sources.commits import CommittedTables, Load
from usagemart.sources.schemas import STAGED_QUERY_COLUMNS
from usagemart.sources.store import fresh_dir
from usagemart.sources.tables import Sources, snapshot, current_log, version_order

STAGED_QUERIES = "stage_queries"
#: The source's own times of a staged query version, kept beside it to compare later versions with.
VERSION = {"changed_on": "version_changed_on", "extracted_at": "version_extracted_at"}

USER_COLUMNS = ["id", "active", "changed_on", "created_on", "email", "fail_login_count",
                "first_name", "last_login", "last_name", "login_count", "username"]
DATABASE_COLUMNS = ["id", "allow_run_async", "cache_timeout", "changed_by_fk", "changed_on",
                    "configuration_method", "created_by_fk", "created_on", "database_name",
                    "expose_in_sqllab", "extra", "force_ctas_schema", "impersonate_user",
                    "select_as_create_table_as", "sqlalchemy_uri"]
DATASET_COLUMNS = ["id", "cache_timeout", "created_by_fk", "changed_by_fk", "created_on",
                   "changed_on", "database_id", "extra", "filter_select_enabled", "is_featured",
                   "is_sqllab_view", "main_dttm_col", "offset", "params", "perm", "schema",
                   "schema_perm", "sql", "table_name", "template_params", "uuid"]
CHART_COLUMNS = ["id", "changed_by_fk", "created_by_fk", "last_saved_by_fk", "changed_on",
                 "created_on", "last_saved_at", "datasource_id", "datasource_name",
                 "datasource_type", "description", "params", "perm", "query_context",
                 "schema_perm", "slice_name", "uuid", "viz_type"]


def _stage(snap: DataFrame, columns: list[str], localized: tuple[str, ...], stamp: Column) -> DataFrame:
    cols = [to_local(c).alias(c) if c in localized else F.col(c) for c in columns]
    return snap.select(*cols, stamp.alias("dw_loaded_at"))


def build_stage_users(users_snapshot: DataFrame, stamp: Column) -> DataFrame:
    """Staged users; ``last_login`` stays in UTC, as the source delivers it."""
    return _stage(users_snapshot, USER_COLUMNS, ("created_on", "changed_on"), stamp)


def build_stage_databases(databases_snapshot: DataFrame, stamp: Column) -> DataFrame:
    """Staged database connections; URIs pass through unmasked."""
    return _stage(databases_snapshot, DATABASE_COLUMNS, ("created_on", "changed_on"), stamp)


def build_stage_datasets(datasets_snapshot: DataFrame, stamp: Column) -> DataFrame:
    """Staged datasets; dataset SQL keeps its case."""
    return _stage(datasets_snapshot, DATASET_COLUMNS, ("created_on", "changed_on"), stamp)


def build_stage_charts(charts_snapshot: DataFrame, stamp: Column) -> DataFrame:
    """Staged charts with created_on, changed_on and last_saved_at localized."""
    return _stage(charts_snapshot, CHART_COLUMNS, ("created_on", "changed_on", "last_saved_at"), stamp)


def stage_query_columns(log: DataFrame) -> list[Column]:
    """The 26 staged query-log columns: banner removed and lower-cased SQL, local changed_on."""
    special = {
        "changed_on": to_local("changed_on").alias("changed_on"),
        "sql": clean_sql("sql").alias("sql"),
        "executed_sql": F.lower("executed_sql").alias("executed_sql"),
    }
    return [special.get(c, F.col(c)) for c in STAGED_QUERY_COLUMNS]


def build_stage_queries(current: DataFrame, stamp: Column) -> DataFrame:
    """Staged log from the current log (one row per query id)."""
    return current.select(*stage_query_columns(current), stamp.alias("dw_loaded_at"))


def build_stage_queries_backfill(log: DataFrame) -> DataFrame:
    """The staged log as daily landing batches would leave it, computed in one pass.

    Batch d holds the rows that landed on UTC date d; each batch upserts a
    version only when it is newer than the stored one.  The row that survives
    all batches is therefore each id's newest version overall, written by the
    batch it landed in, so ``dw_loaded_at`` is the end of that landing day in
    New York time.
    """
    newest = current_log(log)
    landed_end = F.timestamp_add("DAY", F.lit(1), F.to_date("extracted_at").cast("timestamp_ntz"))
    return newest.select(*stage_query_columns(newest), to_local(landed_end).alias("dw_loaded_at"))


def upsert_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert raw log versions by id: an incoming version replaces a stored one only if newer.

    Both sides carry ``changed_on`` and ``extracted_at`` in UTC.  Only stored
    rows whose id occurs in the batch are ranked against the batch (same
    ordering as ``current_log``, the stored row winning ties, so replaying a
    batch changes nothing); the other stored rows pass through without a
    shuffle when the batch's id list is small enough to broadcast.
    """
    incoming = batch.where(F.col("id").isNotNull()).withColumn("_stored", F.lit(0))
    w = Window.partitionBy("id").orderBy(*version_order(), F.col("_stored").desc())
    if stored is None:
        return incoming.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "_stored")
    ids = incoming.select("id").distinct()
    untouched = stored.join(ids, "id", "left_anti")
    touched = stored.join(ids, "id", "left_semi").withColumn("_stored", F.lit(1))
    winners = touched.unionByName(incoming).withColumn("_v", F.row_number().over(w)) \
        .where(F.col("_v") == 1).drop("_v", "_stored")
    return untouched.unionByName(winners)


def newer_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The newest version of each id in ``batch``, if it is newer than the stored one.

    ``stored`` has ``id`` and its version's ``changed_on`` and ``extracted_at``
    (UTC).  Only what has to be written is returned, so a repeated batch gives
    no rows.
    """
    newest = current_log(batch)
    if stored is None:
        return newest
    known = stored.select(F.col("id").alias("_id"), F.struct("changed_on", "extracted_at").alias("_version"))
    version = F.struct("changed_on", "extracted_at")  # compared field by field, NULL lowest
    return newest.join(known, newest["id"] == known["_id"], "left").where(F.col("_id").isNull() | (version > F.col("_version"))).drop("_id", "_version")


def upsert_staged(load: Load, batch: DataFrame, stamp: Column) -> DataFrame:
    """Bring the staged log up to date with the landed versions in ``batch``; returns the rows written.

    ``stamp`` may read the columns of the log.
    """
    stored = load.read_near(STAGED_QUERIES, batch.select("id"))
    if stored is not None:
        stored = stored.select("id", *[F.col(name).alias(source) for source, name in VERSION.items()])
    versions = newer_versions(stored, batch)
    return load.upsert(STAGED_QUERIES, versions.select(
        *stage_query_columns(versions), stamp.alias("dw_loaded_at"), *[F.col(source).alias(name) for source, name in VERSION.items()]), "id")


# Jobs ------------------------------------------------------------------------


def stage_users(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the staged user table from the newest user extract."""
    df = build_stage_users(snapshot(Sources(spark, source_dir).users), run_stamp(run_ts))
    return replace_table(spark, df, target, "stage_users", cluster_by="id")


def stage_databases(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the staged database-connection table from the newest extract."""
    df = build_stage_databases(snapshot(Sources(spark, source_dir).databases), run_stamp(run_ts))
    return replace_table(spark, df, target, "stage_databases", cluster_by="id")


def stage_datasets(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the staged dataset table from the newest extract."""
    df = build_stage_datasets(snapshot(Sources(spark, source_dir).datasets), run_stamp(run_ts))
    return replace_table(spark, df, target, "stage_datasets", cluster_by="id")


def stage_charts(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Replace the staged chart table from the newest extract."""
    df = build_stage_charts(snapshot(Sources(spark, source_dir).charts), run_stamp(run_ts))
    return replace_table(spark, df, target, "stage_charts", cluster_by="id")


def stage_queries(spark: SparkSession, source_dir: str, run_ts=DEFAULT_RUN_TS, target: str | None = None) -> DataFrame:
    """Stage the whole query log: one current row per query id, written clustered by id."""
    df = build_stage_queries(current_log(Sources(spark, source_dir).query_log), run_stamp(run_ts))
    return replace_table(spark, df, target, "stage_queries", cluster_by="id")


def stage_queries_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The staged log, kept up to date by upserting what has landed since the last load of ``root``."""
    tables = CommittedTables(spark, root or fresh_dir(spark, "stage_queries_incremental"))
    for load, batch in landed_batches(tables, Sources(spark, source_dir).query_log):
        upsert_staged(load, batch, landing_stamp())
    return tables.read(STAGED_QUERIES).drop(*VERSION.values())


def landing_day_stamp(day: _dt.date) -> _dt.datetime:
    """Run time of the batch for landing day ``day``: the next midnight UTC."""
    return day_start_stamp(day, 1)

"""Keeping stored facts true after their rows were appended.

* An appended query row often shows a query that was still running.  A refresh
  replaces it once a final version lands.
* A chart's row is replaced when its dataset, type, editor or times change.
* A query row whose user or database wasn't in the dimension yet gets the key
  once the member arrives.

Nothing else is written, and surrogate keys never change.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.functions.timefmt import DEFAULT_RUN_TS, noon_stamp, ntz_literal, run_stamp, to_local
from usagemart.operators.incremental import unseen
from usagemart.plans import dimensions as dims
from usagemart.plans.facts import CHART_FACT_SOURCE_COLUMNS, FACT_CHARTS, FACT_QUERIES, build_fact_charts, query_fact_rows
from usagemart.plans.warehouse import CHART_FACT, CHART_TYPE_DIM, QUERY_DIM, QUERY_LOG, new_nights, together
from usagemart.sources.batches import landed_batches, landing_stamp
from usagemart.sources.commits import CommittedTables, Load
from usagemart.sources.store import fresh_dir
from usagemart.sources.tables import Sources, extract_at, extract_dates, first_batch_versions, latest_versions

FACT = "fact_queries"


def single_query_measures(stamp: Column) -> dict[str, Column]:
    """Measures of a fact row that stands for one query."""
    return {"total_rows": F.col("rows"), "average_rows": F.col("rows"), "average_execution_time": F.col("_seconds"),
            "executions": F.lit(1).cast("long"), "updated_at": stamp}


def versions_to_write(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The query version behind each fact row that ``batch`` adds or replaces.

    A new query enters with its newest version of its first landing day.  From
    then on only final versions (neither running nor without status) count, if
    they are later than the one behind the row.  ``batch`` may hold any number
    of landing days; the result is that of one run per day.  ``stored`` has
    ``id``, ``changed_on`` and ``extracted_at`` (UTC).
    """
    final = batch.where("id is not null and status != 'running'")
    first = first_batch_versions(batch).drop("_day")
    if stored is None:
        return latest_versions(first.unionByName(final))
    known = stored.select(F.col("id").alias("_id"), F.struct("changed_on", "extracted_at").alias("_version"))
    first = first.join(known, F.col("id") == F.col("_id"), "left_anti")
    newest = latest_versions(first.unionByName(final))
    later = F.struct("changed_on", "extracted_at") > F.col("_version")  # field by field, NULL lowest
    return newest.join(known, F.col("id") == F.col("_id"), "left").where(F.col("_id").isNull() | later).drop("_id", "_version")


def refresh_query_fact(load: Load, batch: DataFrame, users: DataFrame, databases: DataFrame, queries: DataFrame) -> DataFrame:
    """Append and replace fact rows for the landed versions in ``batch``; returns the rows written.

    Each row is stamped with the end of the day its version landed on.
    """
    stored = load.read_near(FACT, batch.select("id"))
    if stored is not None:
        stored = stored.select("id", F.col("version_changed_on").alias("changed_on"), F.col("version_extracted_at").alias("extracted_at"))
    chosen = versions_to_write(stored, batch).select(
        "id", "user_id", "database_id", "rows", "start_running_time", "end_time", to_local("changed_on").alias("changed_on"),
        F.col("changed_on").alias("version_changed_on"), F.col("extracted_at").alias("version_extracted_at"))
    rows = query_fact_rows(chosen, users, databases, queries, keep=("version_changed_on", "version_extracted_at")).withColumns(
        single_query_measures(landing_stamp("version_extracted_at")))
    return load.upsert(FACT, rows.select("id", *FACT_QUERIES, "version_changed_on", "version_extracted_at"), "id")


def query_fact_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The query fact with every row on its query's latest final version.

    Landed rows are loaded by quarters, each in one commit; a root that already
    holds the fact continues after what it has loaded.
    """
    src, tables = Sources(spark, source_dir), CommittedTables(spark, root or fresh_dir(spark, "query_fact_refresh"))
    stamp = run_stamp(DEFAULT_RUN_TS)
    load = tables.begin()
    users, databases = (load.replace(name, dims.build_first_load(name, dims.dimension_snapshot(src, name), stamp), dims.MUTABLE_DIMENSIONS[name][2])
                        for name in ("dim_user", "dim_database"))
    queries = load.replace("dim_query", dims.build_dim_query_backfill(src.query_log), "nk_superset_query_details")
    load.commit()
    for load, batch in landed_batches(tables, src.query_log):
        refresh_query_fact(load, batch, users, databases, queries)
    return tables.read(FACT).select(*FACT_QUERIES)


# Charts -----------------------------------------------------------------------


def sync_dimension(load: Load, src: Sources, name: str, day: _dt.date, stamp: Column) -> DataFrame:
    """Bring a stored dimension up to the extract of ``day``; returns only the members written."""
    changes = dims.build_sync(name, load.read(name), dims.dimension_extract(src, name, day), stamp, changes_only=True)
    return load.upsert(name, changes, dims.MUTABLE_DIMENSIONS[name][2])


def outdated(rows: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Rows that aren't stored yet, or differ from the stored row with the same key in more than their stamp."""
    if stored is None:
        return rows
    values = F.struct(*[column for column in rows.columns if column != "updated_at"])
    known = stored.select(F.col(key).alias("_key"), values.alias("_stored"))
    return rows.join(known, F.col(key) == F.col("_key"), "left").where(~values.eqNullSafe(F.col("_stored"))).select(rows.columns)


def refresh_chart_fact(load: Load, src: Sources, day: _dt.date) -> DataFrame:
    """Sync the dimensions with the extracts of ``day``, then append and replace chart rows; returns the rows written.

    Charts that the extract lacks keep their rows.
    """
    stamp = run_stamp(noon_stamp(day))
    charts = extract_at(src.charts.where("id is not null"), day, columns=CHART_FACT_SOURCE_COLUMNS)
    together(*[partial(sync_dimension, load, src, name, day, stamp) for name in dims.MUTABLE_DIMENSIONS],
             lambda: load.append(CHART_TYPE_DIM, dims.build_chart_type_rows(load.read(CHART_TYPE_DIM), charts, dims.chart_type_labels(load.spark), stamp)))
    rows = build_fact_charts(charts, extract_at(src.datasets, day, columns=["id", "database_id"]), load.read("dim_user"), load.read("dim_database"),
                             load.read("dim_dataset"), load.read("dim_chart"), load.read(CHART_TYPE_DIM), stamp)
    key = "sk_superset_chart_details"
    return load.upsert(CHART_FACT, outdated(rows, load.read(CHART_FACT), key), key)


def chart_fact_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The chart fact with every row as of the last extract that has the chart.

    Each extract is one commit; a root that already holds the fact continues
    with the extracts after its last.
    """
    src, tables = Sources(spark, source_dir), CommittedTables(spark, root or fresh_dir(spark, "chart_fact_refresh"))
    loaded = tables.state()["loaded"].get("bi_charts", "")
    for day in extract_dates(src.charts):
        if day.isoformat() > loaded:
            load = tables.begin()
            refresh_chart_fact(load, src, day)
            load.loaded["bi_charts"] = day.isoformat()
            load.commit()
    return tables.read(CHART_FACT).select(*FACT_CHARTS)


# Members that arrive after their facts ------------------------------------------

REPAIRS = "repaired_keys"
#: What a query row refers to: its source id, and the dimension with its natural and surrogate key.
QUERY_REFERENCES = {"user": ("user_id", "dim_user", "nk_superset_user", "sk_superset_user"),
                    "database": ("database_id", "dim_database", "nk_superset_database", "sk_superset_database")}


def repair_references(load: Load, arrived: dict[str, DataFrame], day: _dt.date) -> DataFrame:
    """Replace key 0 in stored query rows whose user or database is among the members that have just ``arrived``.

    Members stored earlier need no look: rows appended since then have their
    keys.  Each replaced key is recorded first, and the fact is rewritten from
    these records; they are returned.
    """
    stored, found = load.read(FACT), []
    for reference, (source, table, nk, sk) in QUERY_REFERENCES.items():
        members = arrived[table].select(F.col(nk).alias("member_id"), F.col(sk).alias("surrogate_key"))
        waiting = stored.where(f"{sk} = 0").select(F.col("id").alias("query_id"), F.col(source).alias("member_id"))
        found.append(waiting.join(members, "member_id").select("query_id", F.lit(reference).alias("reference"), "member_id", "surrogate_key", F.lit(day).alias("extract_date")))
    repairs = load.append(REPAIRS, reduce(DataFrame.unionByName, found))
    keys = repairs.groupBy(F.col("query_id").alias("id")).agg(*[
        F.max(F.when(F.col("reference") == reference, F.col("surrogate_key"))).alias(f"_{reference}") for reference in QUERY_REFERENCES])
    rewritten = stored.join(keys, "id").withColumns({sk: F.coalesce(f"_{reference}", sk) for reference, (_, _, _, sk) in QUERY_REFERENCES.items()})
    load.upsert(FACT, rewritten.select(stored.columns), "id")
    return repairs


def append_queries(load: Load, batch: DataFrame, stamp: Column) -> DataFrame:
    """Add a fact row, with its source ids, for each query of ``batch`` that has none; returns only these."""
    fresh = unseen(latest_versions(batch.where("id is not null")), load.read_near(FACT, batch.select("id")), "id")
    members = load.append(QUERY_DIM, dims.extended(None, load.read(QUERY_DIM), fresh, stamp), "nk_superset_query_details")
    staged = fresh.withColumn("changed_on", to_local("changed_on"))
    rows = query_fact_rows(staged, load.read("dim_user"), load.read("dim_database"), members).withColumns(single_query_measures(stamp))
    return load.upsert(FACT, rows.select("id", "user_id", "database_id", *FACT_QUERIES), "id")


def late_member_repair(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every user and database key that query rows got only after they were appended.

    Each night syncs both dimensions, repairs stored rows and then appends new
    ones, in one commit; a root that already holds the fact continues from there.
    """
    src, tables = Sources(spark, source_dir), CommittedTables(spark, root or fresh_dir(spark, "late_member_repair"))
    extracts = ["bi_users", "bi_databases"]
    for day, until in new_nights(src, tables.state()["loaded"], extracts):
        load, stamp = tables.begin(), run_stamp(noon_stamp(day) if day else until)
        if day:
            arrived = {table: sync_dimension(load, src, table, day, stamp) for _, table, _, _ in QUERY_REFERENCES.values()}
            if load.read(FACT) is not None:
                repair_references(load, arrived, day)
            load.loaded.update(dict.fromkeys(extracts, day.isoformat()))
        since = load.loaded.get(QUERY_LOG, "")
        landed = F.col("extracted_at") <= ntz_literal(until)
        append_queries(load, src.query_log.where(landed & (F.col("extracted_at") > ntz_literal(since)) if since else landed), stamp)
        load.loaded[QUERY_LOG] = max(until.isoformat(" "), since)
        load.commit()
    repairs = tables.read(REPAIRS)
    return repairs if repairs is not None else spark.createDataFrame([], "query_id long, reference string, member_id long, surrogate_key long, extract_date date")

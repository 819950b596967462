"""Whole-warehouse loads: first load, nightly runs, full refresh, undo and reconciliation.

A warehouse keeps its tables in ``CommittedTables``: every load publishes all
tables at once, together with what it has loaded (the newest extract of each
source table, and how far it has read the query log).  The next run continues
from there, however many nights it has missed, and an interrupted run is simply
repeated.

A run writes in proportion to what has changed: staged extracts are replaced,
dimensions and the staged log get their new and changed rows, facts and mined
tables the rows of new queries and charts.

Order within a load: key audit (fails on conflicting ids), staging, the
dimensions, then the facts, so a fact never points at a key that isn't stored.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from usagemart.functions.timefmt import noon_stamp, ntz_literal, run_stamp
from usagemart.operators.rows import row_fingerprint
from usagemart.plans import dimensions as dims
from usagemart.plans import facts, mining, staging
from usagemart.plans.staging import STAGED_QUERIES, VERSION
from usagemart.plans.audits import build_source_key_audit, assert_no_conflicting_ids
from usagemart.sources.commits import CommittedTables, Load
from usagemart.sources.schemas import EXTRACT_TABLES
from usagemart.sources.store import TableStore, fresh_dir
from usagemart.sources.tables import Sources, extract_at, extract_dates

STAGED_EXTRACTS = {
    "bi_users": ("stage_users", staging.build_stage_users),
    "bi_databases": ("stage_databases", staging.build_stage_databases),
    "bi_datasets": ("stage_datasets", staging.build_stage_datasets),
    "bi_charts": ("stage_charts", staging.build_stage_charts),
}
QUERY_DIM = "dim_query"
CHART_TYPE_DIM = "dim_chart_type"
QUERY_FACT = "fact_queries"
CHART_FACT = "fact_charts"
MINED = "query_tables"
TABLES = ([t for t, _ in STAGED_EXTRACTS.values()] + [STAGED_QUERIES] + list(dims.MUTABLE_DIMENSIONS)
          + [CHART_TYPE_DIM, QUERY_DIM, QUERY_FACT, CHART_FACT, MINED])
QUERY_LOG = "bi_query_log"


class MissingExtract(RuntimeError):
    """A source table has no rows for an extract date that others have."""


class Warehouse:
    """The tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = CommittedTables(spark, root)

    def read(self, table: str, number: int | None = None) -> DataFrame | None:
        """A table as of commit ``number``, the newest by default; None if it was never loaded."""
        df = self.tables.read(table, number)
        return df if df is None else df.drop(*VERSION.values())

    def differing(self, table: str, before: int, after: int) -> list[DataFrame]:
        """The rows of a table as of two commits, without rows that are the same because no load between them touched their key."""
        return [rows.drop(*VERSION.values()) for rows in self.tables.differing(table, before, after)]

    def summary(self) -> DataFrame:
        """Row count of every table."""
        return reduce(DataFrame.unionByName, [self.read(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows")
                                              for table in TABLES])


def together(*steps: Callable[[], object]) -> None:
    """Run steps that write different tables at the same time, so that small tables don't wait for each other's jobs."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


@contextmanager
def kept_on_disk(*frames: DataFrame) -> Iterator[None]:
    """Compute ``frames`` once for all queries within the block that contain them; executors keep the rows on their disks, not in memory."""
    for frame in frames:
        frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def load_extracts(load: Load, src: Sources, day: _dt.date, stamp) -> None:
    """Stage the extracts of ``day``, sync the dimensions and add fact rows for new charts."""
    delivered = {name: src.raw(name).where(F.col("extract_date") == F.lit(day)) for name in EXTRACT_TABLES}
    audit = build_source_key_audit(delivered)
    with kept_on_disk(*delivered.values(), audit):
        missing = set(EXTRACT_TABLES) - {row.table_name for row in audit.where("row_count > 0").collect()}
        if missing:
            raise MissingExtract(f"no rows for extract {day}: {', '.join(sorted(missing))}; a sync would delete every member")
        assert_no_conflicting_ids(audit)
        extracts = {name: extract_at(src.raw(name), day) for name in EXTRACT_TABLES}
        stage = lambda name, table, build: lambda: load.replace(table, build(extracts[name], stamp), "id")
        sync = lambda name, table, nk: lambda: load.upsert(name, dims.build_sync(name, load.read(name), extracts[table], stamp, changes_only=True), nk)
        together(*[stage(name, table, build) for name, (table, build) in STAGED_EXTRACTS.items()],
                 *[sync(name, table, nk) for name, (table, _, nk, _, _, _) in dims.MUTABLE_DIMENSIONS.items()],
                 lambda: load.append(CHART_TYPE_DIM, dims.build_chart_type_rows(load.read(CHART_TYPE_DIM), extracts["bi_charts"], dims.chart_type_labels(load.spark), stamp)))
        rows = facts.build_fact_charts(extracts["bi_charts"], extracts["bi_datasets"], load.read("dim_user"), load.read("dim_database"),
                                       load.read("dim_dataset"), load.read("dim_chart"), load.read(CHART_TYPE_DIM), stamp)
        load.append(CHART_FACT, facts.unseen_rows(rows, load.read(CHART_FACT), "sk_superset_chart_details"))
    load.loaded.update(dict.fromkeys(EXTRACT_TABLES, day.isoformat()))


def load_log(load: Load, batch: DataFrame, stamp) -> None:
    """Upsert the query versions of ``batch``, then extend the query dimension, the query fact and the mined tables by the new queries."""
    written = staging.upsert_staged(load, batch, stamp)
    members = dims.extended(load.read_near(QUERY_DIM, written.select("id")), load.read(QUERY_DIM), written, stamp)
    members = load.append(QUERY_DIM, members, "nk_superset_query_details")
    new = written.join(members.select(F.col("nk_superset_query_details").alias("id")), "id", "left_semi")
    together(lambda: load.append(QUERY_FACT, facts.build_fact_queries(new, load.read("dim_user"), load.read("dim_database"), members, stamp)),
             lambda: load.append(MINED, mining.build_query_tables(new.select("id", "sql")).to(mining.QUERY_TABLES_SCHEMA)))


def load_until(load: Load, src: Sources, day: _dt.date | None, until: _dt.datetime, stamp) -> None:
    """Everything new up to an extract date (if any) and a landing time of the log."""
    if day is not None:
        load_extracts(load, src, day, stamp)
    landed, since = F.col("extracted_at") <= ntz_literal(until), load.loaded.get(QUERY_LOG)
    load_log(load, src.query_log.where(landed if since is None else landed & (F.col("extracted_at") > ntz_literal(since))), stamp)
    load.loaded[QUERY_LOG] = max(until.isoformat(" "), since or "")


def log_end(src: Sources) -> _dt.datetime:
    """The newest landing time of the query log."""
    return src.query_log.agg(F.max("extracted_at")).first()[0] or _dt.datetime(1970, 1, 1)


def first_load(spark: SparkSession, source_dir: str, root: str, run_ts=None) -> Warehouse:
    """Build every table from the newest extracts and the whole log, in place of whatever ``root`` holds.

    Deleted members are left out and keys start from 1.  Until everything is
    written, readers keep seeing the old tables.
    """
    warehouse, src = Warehouse(spark, root), Sources(spark, source_dir)
    day, load = max(day for name in EXTRACT_TABLES for day in extract_dates(src.raw(name))), warehouse.tables.begin(empty=True)
    load_until(load, src, day, log_end(src), run_stamp(run_ts or noon_stamp(day)))
    load.commit()
    return warehouse


def new_nights(src: Sources, loaded: dict[str, str], extracts: Iterable[str] = EXTRACT_TABLES) -> list[tuple[_dt.date | None, _dt.datetime]]:
    """What is still to load: extract dates with the landing time up to which their run reads the log, oldest first.

    A run reads what had landed by noon UTC of its date; the last one reads all
    the rest.  Without new extracts, new log rows make a run of their own.
    """
    days = sorted({day for name in extracts for day in extract_dates(src.raw(name)) if day.isoformat() > loaded.get(name, "")})
    end = log_end(src)
    if days:
        return [*((day, min(end, noon_stamp(day))) for day in days[:-1]), (days[-1], end)]
    return [(None, end)] if end > _dt.datetime.fromisoformat(loaded.get(QUERY_LOG, "1970-01-01")) else []


def nightly(spark: SparkSession, source_dir: str, root: str, run_ts=None) -> Warehouse:
    """Load every extract and all log rows that ``root`` doesn't hold yet, one commit for each extract date.

    Runs are stamped with ``run_ts``, by default noon UTC of their extract
    date.  If a source table lacks a date that others have, the run stops.
    """
    warehouse, src = Warehouse(spark, root), Sources(spark, source_dir)
    for day, until in new_nights(src, warehouse.tables.state()["loaded"]):
        load = warehouse.tables.begin()
        load_until(load, src, day, until, run_stamp(run_ts or (noon_stamp(day) if day else until)))
        load.commit()
    return warehouse


# Reconciliation and undo ----------------------------------------------------------

#: Natural keys of the stored tables; facts hold surrogate keys, whose dimension comes second.
TABLE_KEYS = {table: ("id", None) for table in [*(table for table, _ in STAGED_EXTRACTS.values()), STAGED_QUERIES, MINED]} | {
    name: (entry[2], None) for name, entry in dims.MUTABLE_DIMENSIONS.items()} | {
    CHART_TYPE_DIM: ("nk_superset_chart_type", None), QUERY_DIM: ("nk_superset_query_details", None),
    QUERY_FACT: ("sk_superset_query_details", QUERY_DIM), CHART_FACT: ("sk_superset_chart_details", "dim_chart")}

#: Each fact's references: column, dimension and the dimension's own key column.
REFERENCES = {
    QUERY_FACT: [("sk_superset_user", "dim_user", "sk_superset_user"), ("sk_superset_database", "dim_database", "sk_superset_database"),
                 ("sk_superset_query_details", QUERY_DIM, "sk_superset_query_details")],
    CHART_FACT: [("sk_created_by_superset_user", "dim_user", "sk_superset_user"), ("sk_changed_by_superset_user", "dim_user", "sk_superset_user"),
                 ("sk_superset_database", "dim_database", "sk_superset_database"), ("sk_superset_dataset_details", "dim_dataset", "sk_superset_dataset_details"),
                 ("sk_superset_chart_type", CHART_TYPE_DIM, "sk_superset_chart_type"), ("sk_superset_chart_details", "dim_chart", "sk_superset_chart_details")]}


def natural_keys(warehouse: Warehouse, table: str, rows: DataFrame, number: int | None = None) -> DataFrame:
    """Rows of a table as of commit ``number`` with their natural key as text in ``key``.

    Fact rows also get ``known``, which is NULL if their key isn't in the dimension; ``key`` is then the surrogate key, marked.
    """
    column, dimension = TABLE_KEYS[table]
    if dimension is None:
        return rows.withColumn("key", F.col(column).cast("string"))
    members = warehouse.read(dimension, number).select(column, F.col(TABLE_KEYS[dimension][0]).cast("string").alias("member"), F.lit(True).alias("known"))
    return rows.join(members, column, "left").withColumn("key", F.coalesce("member", F.concat(F.lit("unknown "), F.col(column)))).drop("member")


def source_keys(src: Sources) -> dict[str, DataFrame]:
    """The keys that each stored table must hold, as text, each once."""
    ids = lambda rows: rows.where("id is not null").select(F.col("id").cast("string").alias("key")).distinct()
    newest = lambda name: src.raw(name).where(F.col("extract_date") == src.raw(name).select(F.max("extract_date")).scalar())
    keys = {table: ids(newest(name)) for name, (table, _) in STAGED_EXTRACTS.items()}
    keys |= {name: ids(src.raw(entry[0])) for name, entry in dims.MUTABLE_DIMENSIONS.items()}
    keys[CHART_TYPE_DIM] = src.charts.where("viz_type is not null").select(F.col("viz_type").alias("key")).distinct()
    return keys | {CHART_FACT: keys["dim_chart"]} | dict.fromkeys([STAGED_QUERIES, QUERY_DIM, QUERY_FACT, MINED], ids(src.query_log))


def stored_keys(warehouse: Warehouse, table: str) -> DataFrame:
    """A table's rows as (table_name, key, broken); ``broken`` rows refer to a member that doesn't exist."""
    rows, lost = natural_keys(warehouse, table, warehouse.read(table)), F.lit(False)
    for number, (column, dimension, sk) in enumerate(REFERENCES.get(table, [])):
        found = "known"
        if dimension != TABLE_KEYS[table][1]:
            found = f"found_{number}"
            rows = rows.join(warehouse.read(dimension).select(F.col(sk).alias(column), F.lit(True).alias(found)).distinct(), column, "left")
        lost = lost | ((F.col(column) != 0) & F.col(found).isNull())
    return rows.select(F.lit(table).alias("table_name"), "key", lost.alias("broken"))


def reconciled(warehouse: Warehouse, src: Sources) -> DataFrame:
    """One row per stored table: keys it must hold, rows it has, keys missing or repeated, and references to members that don't exist.

    Tables that must hold the same keys are compared with them in one join.
    """
    tables_of = defaultdict(list)
    for table, wanted in source_keys(src).items():
        tables_of[wanted].append(table)
    parts = []
    for wanted, tables in tables_of.items():
        own = {table: F.col("table_name") == table for table in tables}
        stored = reduce(DataFrame.unionByName, [stored_keys(warehouse, table) for table in tables]).groupBy("key").agg(
            *[F.count_if(own[table]).alias(table) for table in tables], *[F.count_if(own[table] & F.col("broken")).alias(f"{table}_broken") for table in tables])
        both = wanted.withColumn("wanted", F.lit(True)).join(stored, "key", "full_outer")
        total = lambda column: F.coalesce(F.sum(column), F.lit(0))
        parts.append(both.agg(F.array(*[F.struct(
            F.lit(table).alias("table_name"), F.count("wanted").alias("source_keys"), total(table).alias("stored_rows"),
            F.count_if(F.col("wanted") & (F.coalesce(table, F.lit(0)) == 0)).alias("missing_keys"), F.count_if(F.col(table) > 1).alias("repeated_keys"),
            total(f"{table}_broken").alias("broken_references")) for table in tables]).alias("tables")).select(F.inline("tables")))
    return reduce(DataFrame.unionByName, parts)


def changed_between(warehouse: Warehouse, table: str, before: int, after: int) -> DataFrame:
    """One row with the number of keys whose row differs between two commits, load stamps aside."""
    def fingerprints(rows: DataFrame, number: int, name: str) -> DataFrame:
        rows = natural_keys(warehouse, table, rows, number).drop("dw_loaded_at", "updated_at", "known")
        return rows.select("key", row_fingerprint(rows).alias(name))
    old, new = warehouse.differing(table, before, after)
    both = fingerprints(old, before, "old").join(fingerprints(new, after, "new"), "key", "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).agg(F.count_distinct("key").alias("changed_keys"))


# Jobs ---------------------------------------------------------------------------


def warehouse_first_load(spark: SparkSession, source_dir: str, root: str | None = None, run_ts=None) -> DataFrame:
    """Whole first load into a warehouse root; returns the row count of every table."""
    return first_load(spark, source_dir, root or fresh_dir(spark, "warehouse"), run_ts).summary()


def warehouse_nightly_run(spark: SparkSession, source_dir: str, root: str | None = None, run_ts=None) -> DataFrame:
    """Load all extracts and log rows that a warehouse root doesn't hold yet; returns row counts."""
    return nightly(spark, source_dir, root or fresh_dir(spark, "warehouse"), run_ts).summary()


def warehouse_full_refresh(spark: SparkSession, source_dir: str, root: str | None = None, run_ts=None) -> DataFrame:
    """Rebuild every table from the newest sources: deleted members go, keys are renumbered; returns row counts."""
    return first_load(spark, source_dir, root or fresh_dir(spark, "warehouse"), run_ts).summary()


def warehouse_reconciliation(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load what is new, twice, and compare every stored table with its source: nothing lost, doubled or broken."""
    root = root or fresh_dir(spark, "warehouse")
    nightly(spark, source_dir, root)
    return reconciled(nightly(spark, source_dir, root), Sources(spark, source_dir))


def warehouse_rollback(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Undo all nightly runs after the first in every table at once, load them again, and count rows before, between and after."""
    warehouse = nightly(spark, source_dir, root or fresh_dir(spark, "warehouse"))
    first, last = warehouse.tables.numbers()[0], warehouse.tables.numbers()[-1]
    restored = warehouse.tables.restore(first)
    nightly(spark, source_dir, warehouse.tables.root)
    count = lambda table, number, name: warehouse.read(table, number).select(F.count(F.lit(1))).scalar().alias(name)
    return reduce(DataFrame.unionByName, [changed_between(warehouse, table, last, restored).select(
        F.lit(table).alias("table_name"), count(table, last, "rows_loaded"), count(table, restored, "rows_restored"), count(table, None, "rows_reloaded"), "changed_keys")
        for table in TABLES])


def query_usage_report(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Who ran what: the query fact per local date, database and user, with names and successes."""
    root = store_root or fresh_dir(spark, "query_usage_report")
    fact = facts.fact_queries(spark, source_dir, store_root=root)
    store = TableStore(spark, root)
    return build_query_usage_report(fact, store.read_latest("dim_user"),
                                    store.read_latest("dim_database"),
                                    store.read_latest(QUERY_DIM))


def build_query_usage_report(fact: DataFrame, users: DataFrame, databases: DataFrame, queries: DataFrame) -> DataFrame:
    q = queries.select(F.col("sk_superset_query_details"), F.col("has_succeeded"))
    rows = fact.join(q, "sk_superset_query_details", "left")
    agg = rows.groupBy("sk_executed_date", "sk_superset_database", "sk_superset_user").agg(
        F.sum("executions").alias("executions"), F.sum("total_rows").alias("total_rows"),
        F.sum(F.when(F.col("has_succeeded") == F.lit(True), F.col("executions")).otherwise(F.lit(0))).alias("succeeded"))
    u = users.select("sk_superset_user", "username")
    d = databases.select("sk_superset_database", "database_name")
    return agg.join(d, "sk_superset_database", "left").join(u, "sk_superset_user", "left").select(
        "sk_executed_date", "sk_superset_database", "sk_superset_user", "database_name", "username",
        "executions", "total_rows", F.col("succeeded").cast("bigint").alias("succeeded"))

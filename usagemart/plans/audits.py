"""Data-quality audits of the landings: keys, references, change classes, credentials."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.functions import uri
from usagemart.operators.keys import dense_keys
from usagemart.operators.rows import row_fingerprint
from usagemart.sources.schemas import EXTRACT_TABLES
from usagemart.sources.tables import Sources, snapshot


class ConflictingKeysError(ValueError):
    """An extract holds two different rows for one id."""


def build_source_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Key health per table and extract (the query log is one group with a NULL extract date)."""
    parts = []
    for name, df in tables.items():
        group = F.col("extract_date") if "extract_date" in df.columns else F.lit(None).cast("date")
        # Whole rows are compared through their fingerprints, so texts never cross the shuffle.
        rows = df.select(group.alias("extract_date"), "id", row_fingerprint(df).alias("_row"))
        versions = rows.groupBy("extract_date", "id", "_row").agg(F.count(F.lit(1)).alias("_copies"))
        ids = versions.groupBy("extract_date", "id").agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        totals = ids.groupBy("extract_date").agg(
            F.sum("_rows").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_rows"))), F.lit(0)).alias("null_ids"),
            F.count("id").alias("distinct_ids"),
            F.sum("_versions").alias("_distinct_rows"),
            F.count(F.when(F.col("id").isNotNull() & (F.col("_versions") > 1), 1)).alias("conflicting_ids"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "extract_date", "row_count", "null_ids",
            "distinct_ids", (F.col("row_count") - F.col("null_ids") - F.col("distinct_ids")).alias("repeated_id_rows"),
            (F.col("row_count") - F.col("_distinct_rows")).alias("identical_repeats"), "conflicting_ids"))
    return reduce(DataFrame.unionByName, parts)


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULL ids, repeated ids, exact repeats and conflicting ids per table and extract."""
    src = Sources(spark, source_dir)
    tables = {name: src.raw(name) for name in EXTRACT_TABLES}
    tables["bi_query_log"] = src.query_log
    return build_source_key_audit(tables)


def assert_no_conflicting_ids(audit: DataFrame) -> None:
    """Fail the load when an extract holds conflicting rows for one id.

    The query log is exempt: it holds several versions per query by design.
    """
    bad = audit.where((F.col("table_name") != "bi_query_log") & (F.col("conflicting_ids") > 0)) \
        .select("table_name", "extract_date", "conflicting_ids").limit(20).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}@{r.extract_date}: {r.conflicting_ids}" for r in bad)
        raise ConflictingKeysError(f"extracts with conflicting ids: {detail}")


# (reference name, source, column, target, only charts of datasource_type 'table')
REFERENCES = (
    ("bi_query_log.user_id", "bi_query_log", "user_id", "bi_users"),
    ("bi_query_log.database_id", "bi_query_log", "database_id", "bi_databases"),
    ("bi_datasets.created_by_fk", "bi_datasets", "created_by_fk", "bi_users"),
    ("bi_datasets.database_id", "bi_datasets", "database_id", "bi_databases"),
    ("bi_charts.created_by_fk", "bi_charts", "created_by_fk", "bi_users"),
    ("bi_charts.changed_by_fk", "bi_charts", "changed_by_fk", "bi_users"),
    ("bi_charts.datasource_id", "bi_charts", "datasource_id", "bi_datasets"),
)


def build_orphan_references(rows: dict[str, DataFrame], targets: dict[str, DataFrame]) -> DataFrame:
    """Per reference column: rows checked, NULL rows, rows and distinct values pointing nowhere."""
    parts = []
    for name, source, column, target in REFERENCES:
        df = rows[source]
        if source == "bi_charts" and column == "datasource_id":
            df = df.where(F.col("datasource_type") == "table")
        ids = targets[target].select(F.col("id").alias("_target")).distinct()
        refs = df.select(F.col(column).alias("_ref"))
        joined = refs.join(ids, refs["_ref"] == ids["_target"], "left")
        orphan = F.col("_ref").isNotNull() & F.col("_target").isNull()
        parts.append(joined.agg(
            F.count("_ref").alias("checked"),
            F.count(F.when(F.col("_ref").isNull(), 1)).alias("null_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col("_ref"))).alias("orphan_ids"),
        ).select(F.lit(name).alias("reference"), "checked", "null_rows", "orphan_rows", "orphan_ids"))
    return reduce(DataFrame.unionByName, parts)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referential-integrity audit of every reference column against the newest extracts."""
    src = Sources(spark, source_dir)
    needed = {"bi_users": ["id"], "bi_databases": ["id"], "bi_datasets": ["id", "created_by_fk", "database_id"],
              "bi_charts": ["id", "created_by_fk", "changed_by_fk", "datasource_id", "datasource_type"]}
    snaps = {name: snapshot(src.raw(name), columns=cols) for name, cols in needed.items()}
    rows = dict(snaps, bi_query_log=src.current_log())
    return build_orphan_references(rows, snaps)


def build_snapshot_change_classes(name: str, extracts: DataFrame) -> DataFrame:
    """Inserted, updated, deleted and revived ids between consecutive extracts of one table.

    Consecutive extracts are paired through a small table of extract dates
    (one row per nightly extract, so broadcasting it is bounded by the number
    of extracts), and every pair is compared in one join.
    """
    rows = extracts.distinct()
    attrs = [c for c in rows.columns if c not in ("id", "extract_date")]
    dates = rows.select("extract_date").distinct()
    nxt = dates.select("extract_date",
                       F.lead("extract_date").over(Window.orderBy("extract_date")).alias("_next"))
    first = rows.groupBy("id").agg(F.min("extract_date").alias("_first"))
    # Members are compared through fingerprints of their attributes, so only
    # (id, extract, fingerprint) crosses the shuffles of the join.
    printed = rows.select("id", "extract_date", row_fingerprint(rows, attrs).alias("_fp"))
    cur = printed.select("id", F.col("extract_date").alias("_e"), F.col("_fp").alias("_c")) \
        .withColumn("_in_e", F.lit(True))
    prev = printed.join(F.broadcast(nxt), "extract_date").where(F.col("_next").isNotNull()) \
        .select("id", F.col("_next").alias("_e"), F.col("_fp").alias("_p")) \
        .withColumn("_in_p", F.lit(True))
    later = F.broadcast(nxt.where(F.col("_next").isNotNull()).select(F.col("_next").alias("_e")))
    both = cur.join(later, "_e").join(prev, ["id", "_e"], "full_outer").join(first, "id", "left")
    diff = F.coalesce(F.col("_c") != F.col("_p"), F.lit(False))
    in_e, in_p = F.col("_in_e").isNotNull(), F.col("_in_p").isNotNull()
    cls = (F.when(in_e & ~in_p & (F.col("_e") == F.col("_first")), F.lit("inserted"))
           .when(in_e & ~in_p, F.lit("revived"))
           .when(~in_e & in_p, F.lit("deleted"))
           .when(diff, F.lit("updated")))
    return both.select(F.lit(name).alias("table_name"), F.col("_e").alias("extract_date"), "id",
                       cls.alias("change_class")).where(F.col("change_class").isNotNull())


def snapshot_change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change class of every changed member between consecutive extracts of the four extract tables."""
    src = Sources(spark, source_dir)
    return reduce(DataFrame.unionByName, [build_snapshot_change_classes(n, src.raw(n)) for n in EXTRACT_TABLES])


def build_connection_uri_audit(databases: DataFrame) -> DataFrame:
    return databases.select("id", "database_name", uri.has_password("sqlalchemy_uri").alias("has_password"),
                            uri.mask_uri("sqlalchemy_uri").alias("masked_uri"))


def connection_uri_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connections whose URI exposes a password, with a masked URI for each."""
    return build_connection_uri_audit(
        snapshot(Sources(spark, source_dir).databases, columns=["id", "database_name", "sqlalchemy_uri"]))


def dense_query_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..n for every distinct query id in id order, without a single-task window."""
    ids = Sources(spark, source_dir).query_log.where(F.col("id").isNotNull()).select("id").distinct()
    return dense_keys(ids, "id", "sk")

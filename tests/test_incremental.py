"""One-pass backfills equal the batch-by-batch runs they stand for."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from usagemart.functions.timefmt import run_stamp, day_start_stamp
from usagemart.plans import dimensions as dims
from usagemart.plans import staging
from usagemart.sources.commits import CommittedTables
from usagemart.sources.schemas import BI_QUERY_LOG, STAGED_QUERY_COLUMNS
from usagemart.sources.tables import latest_versions


def _log(spark):
    """Made-up change-feed rows: versions landing late, a re-delivery, NULL times."""
    def row(i, status, changed, landed, sql="select 1 from t"):
        values = {f.name: None for f in BI_QUERY_LOG.fields}
        values.update(id=i, client_id=f"c{i}", database_id=1, user_id=3, status=status, sql=sql,
                      executed_sql=sql.upper() if sql else None, changed_on=changed, extracted_at=landed,
                      start_time=Decimal("1000"), start_running_time=Decimal("1000"), end_time=Decimal("3500"))
        return tuple(values[f.name] for f in BI_QUERY_LOG.fields)
    d = dt.datetime
    rows = [
        row(1, "running", d(2026, 1, 1, 10), d(2026, 1, 1, 10, 5)),
        row(1, "success", d(2026, 1, 1, 11), d(2026, 1, 2, 1)),
        row(2, "success", d(2026, 1, 1, 9), d(2026, 1, 1, 9, 1)),
        row(2, "success", d(2026, 1, 1, 9), d(2026, 1, 1, 9, 1)),            # re-delivered copy
        row(3, "failed", d(2026, 1, 2, 8), d(2026, 1, 3, 2)),
        row(3, "running", d(2026, 1, 2, 7), d(2026, 1, 4, 2)),               # older version landing later
        row(4, "running", None, d(2026, 1, 2, 3)),
        row(4, "success", d(2026, 1, 2, 4), d(2026, 1, 2, 5)),
        row(0, "success", d(2026, 1, 3, 4), d(2026, 1, 3, 5), sql=None),
    ]
    return spark.createDataFrame(rows, BI_QUERY_LOG)


def _days(log):
    return sorted({r.d for r in log.select(F.to_date("extracted_at").alias("d")).distinct().collect()})


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staged_log_backfill_equals_daily_upserts(spark):
    log = _log(spark)
    stored = None
    staged = None
    for day in _days(log):
        batch = log.where(F.to_date("extracted_at") == F.lit(day))
        merged = staging.upsert_versions(stored, batch)
        stamp = run_stamp(day_start_stamp(day, 1))
        if stored is None:
            changed = merged.withColumn("dw_loaded_at", stamp)
        else:
            keep = staged.join(merged.select("id", "changed_on", "extracted_at"),
                               ["id", "changed_on", "extracted_at"], "left_semi")
            fresh = merged.join(staged.select("id", "changed_on", "extracted_at"),
                                ["id", "changed_on", "extracted_at"], "left_anti").withColumn("dw_loaded_at", stamp)
            changed = keep.unionByName(fresh)
        staged = spark.createDataFrame(changed.collect(), changed.schema)
        stored = spark.createDataFrame(merged.collect(), merged.schema)
    replayed = staged.select(*staging.stage_query_columns(staged), "dw_loaded_at")
    backfill = staging.build_stage_queries_backfill(log)
    cols = list(STAGED_QUERY_COLUMNS) + ["dw_loaded_at"]
    assert _rows(backfill, cols) == _rows(replayed, cols)
    # Rerunning the last batch changes nothing.
    last = log.where(F.to_date("extracted_at") == F.lit(_days(log)[-1]))
    assert _rows(staging.upsert_versions(stored, last), ["id", "changed_on", "extracted_at"]) == \
        _rows(stored, ["id", "changed_on", "extracted_at"])


def test_query_dimension_backfill_equals_daily_extension(spark):
    log = _log(spark)
    stored = None
    for day in _days(log):
        batch = latest_versions(log.where(F.to_date("extracted_at") == F.lit(day)))
        rows = dims.build_query_dim_rows(stored, batch, run_stamp(day_start_stamp(day, 1)))
        rows = spark.createDataFrame(rows.collect(), rows.schema)
        stored = rows if stored is None else stored.unionByName(rows)
    assert _rows(dims.build_dim_query_backfill(log), dims.QUERY_DIM) == _rows(stored, dims.QUERY_DIM)


def test_stored_tables_follow_a_growing_log(spark, scratch):
    """Two loads of a growing log equal one of the whole, and a repeated load writes nothing."""
    log = _log(spark)
    for name, rows in (("early", log.where("extracted_at < timestamp_ntz'2026-01-02 04:00:00'")), ("whole", log)):
        rows.write.parquet(f"{scratch}/{name}/bi_query_log.parquet")
    for job, columns, whole in ((staging.stage_queries_incremental, [*STAGED_QUERY_COLUMNS, "dw_loaded_at"], staging.build_stage_queries_backfill(log)),
                                (dims.dim_query_incremental, ["nk_superset_query_details", "has_succeeded"], None)):
        root = f"{scratch}/{job.__name__}"
        early = _rows(job(spark, f"{scratch}/early", root), columns)
        later = _rows(job(spark, f"{scratch}/whole", root), columns)
        assert later == (_rows(whole, columns) if whole else sorted({*early, (3, False), (0, True)}))
        commits = CommittedTables(spark, root).numbers()
        assert _rows(job(spark, f"{scratch}/whole", root), columns) == later and CommittedTables(spark, root).numbers() == commits

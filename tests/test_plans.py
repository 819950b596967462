"""Plan checks: pushdown, pruning, no Python in the hot path, no single-task numbering."""

import os

import pytest
from pyspark.sql import functions as F

from usagemart.operators.keys import dense_keys
from usagemart.plans import activity, mining, reports
from usagemart.sources.tables import Sources, snapshot

from conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(data_root(), "sf0.001"))


def test_snapshot_bound_is_pushed_into_the_scan(src):
    p = plan(snapshot(src.users).select("id"))
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date,ScalarSubquery" in p


def test_scan_reads_only_needed_columns(src):
    p = plan(reports.build_distinct_users_by_database_day(src.current_log()))
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line]
    assert read_schema and all("sql" not in line and "executed_sql" not in line for line in read_schema)


@pytest.mark.parametrize("build", [
    lambda s: mining.build_query_tables(mining.build_pending_queries(s.current_log(), None)),
    lambda s: reports.build_user_sql_feature_profile(reports.current_flags(s.query_log, "user_id")),
    lambda s: reports.build_repeated_query_texts(s.current_log()),
    lambda s: activity.build_failed_query_retries(reports.current_values(
        s.query_log, "user_id", "database_id", "status", "start_time", activity.normalized_text_key().alias("_text"))),
    lambda s: activity.build_query_concurrency_peak(s.current_log()),
])
def test_no_python_udfs(src, build):
    p = plan(build(src))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_latest_versions_limit_before_the_shuffle(src):
    p = src.current_log().select("id")._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in p


def test_dense_keys_do_not_number_in_one_partition(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("k"))
    p = plan(dense_keys(df, "k", "sk", ranges=12))
    windows = [line for line in p.splitlines() if "Window [" in line]
    assert windows and all("sum(_n" in line for line in windows)  # only sizes of ranges are added up in one place


def test_text_is_reduced_before_the_dedupe_shuffle(src):
    p = plan(reports.build_user_sql_feature_profile(reports.current_flags(src.query_log, "user_id")))
    below = p[p.index("Exchange hashpartitioning(id"):]
    projected = [line for line in below.splitlines() if "Project [" in line][0]
    passed_through = projected.split("Project [")[1].split("coalesce(")[0]
    assert "AS has_cte" in projected and "executed_sql" not in passed_through


def test_lookup_snapshots_read_only_needed_columns(spark):
    p = plan(reports.daily_queries_by_database(spark, os.path.join(data_root(), "sf0.001")))
    scans = [line for line in p.splitlines() if "bi_databases" in line and "ReadSchema" in line]
    assert all("sqlalchemy_uri" not in line for line in scans)

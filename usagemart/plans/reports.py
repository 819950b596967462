"""Usage reports over the current query log and the newest metadata extracts.

Each report has a builder over DataFrames (``build_*``) and a job of
``(spark, source_dir)``.  They are grouped aggregations planned with
map-side partial aggregation, so a hot user or database (the scheduler
account runs a tenth of all queries) is pre-aggregated before any shuffle.
Top-k reports use a window rank that Spark limits per partition before the
shuffle; exact distinct counts are planned by Spark as two-level aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.functions import sqltext
from usagemart.functions.timefmt import (half_up_mean, 
    to_local, epoch_ms_to_utc, elapsed_seconds_decimal, elapsed_seconds_double, week_start,
    month_start, iso_weekday, minute_key, minute_label, ntz_literal)
from usagemart.operators.rows import row_fingerprint
from usagemart.plans.dimensions import chart_type_labels, label_codes
from usagemart.operators.keys import dense_keys
from usagemart.sources.tables import Sources, current_values, latest_extract_date, snapshot

FAILED_STATUSES = ("failed", "timed_out")
LIMITING_FACTORS = ("QUERY", "DROPDOWN", "QUERY_AND_DROPDOWN")
# End of the loaded log: midnight UTC after its last day, the time of the nightly run.
DEFAULT_LOG_END = "2026-03-09 00:00:00"


def _failed() -> Column:
    return F.col("status").isin(*FAILED_STATUSES)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _local_date() -> Column:
    return F.to_date(to_local("changed_on"))


def _ratio(num: str, den: str) -> Column:
    return (F.col(num).cast("double") / F.col(den).cast("double"))


# Query-log reports --------------------------------------------------------------


def build_daily_queries_by_database(current: DataFrame, databases: DataFrame) -> DataFrame:
    per_day = current.select(
        _local_date().alias("local_date"), "database_id", "rows",
        elapsed_seconds_decimal("start_running_time", "end_time").alias("_seconds"),
    ).groupBy("local_date", "database_id").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("rows").alias("total_rows"),
        half_up_mean("_seconds").alias("average_execution_time"),
    )
    names = databases.select(F.col("id").alias("database_id"), "database_name")
    return per_day.join(names, "database_id", "left").select(
        "local_date", "database_id", "database_name", "executions", "total_rows", "average_execution_time")


def daily_queries_by_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries, rows and mean run time per database and New York day."""
    src = Sources(spark, source_dir)
    return build_daily_queries_by_database(src.current_log(), snapshot(src.databases, columns=["id", "database_name"]))


def build_distinct_users_by_database_day(current: DataFrame, approximate: bool = False) -> DataFrame:
    users = (F.approx_count_distinct("user_id", 0.01) if approximate else F.count_distinct("user_id"))
    out = current.where(F.col("changed_on").isNotNull()) \
        .select(_local_date().alias("local_date"), "database_id", "user_id") \
        .groupBy("local_date", "database_id") \
        .agg(users.alias("users_estimate" if approximate else "users"), F.count(F.lit(1)).alias("queries"))
    return out


def distinct_users_by_database_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct users and queries per database and New York day."""
    return build_distinct_users_by_database_day(Sources(spark, source_dir).current_log())


def approx_distinct_users_by_database_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per database and day from mergeable HyperLogLog++ sketches (about 1% error)."""
    return build_distinct_users_by_database_day(Sources(spark, source_dir).current_log(), approximate=True) \
        .select("local_date", "database_id", F.col("users_estimate").cast("bigint").alias("users_estimate"),
                "queries")


def build_hourly_query_load(current: DataFrame) -> DataFrame:
    local = to_local(epoch_ms_to_utc("start_time"))
    return current.where(F.col("start_time").isNotNull()) \
        .select(iso_weekday(F.to_date(local)).alias("weekday"), F.hour(local).cast("int").alias("hour"),
                "user_id", "status") \
        .groupBy("weekday", "hour").agg(
            F.count(F.lit(1)).alias("queries"), F.count_distinct("user_id").alias("users"),
            _count_if(_failed()).alias("failures"))


def hourly_query_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries, users and failures per local weekday and hour of query start."""
    return build_hourly_query_load(Sources(spark, source_dir).current_log())


def build_minute_of_day_profile(current: DataFrame) -> DataFrame:
    local = to_local("changed_on")
    return current.select(minute_key(local).alias("sk_time"), F.to_date(local).alias("_day")) \
        .groupBy("sk_time").agg(F.count(F.lit(1)).alias("executions"),
                                F.count_distinct("_day").alias("distinct_days")) \
        .select("sk_time", minute_label(F.col("sk_time")).alias("nk_time"), "executions", "distinct_days")


def minute_of_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executions per minute-of-day key of the local changed_on."""
    return build_minute_of_day_profile(Sources(spark, source_dir).current_log())


def build_user_query_activity(current: DataFrame, users: DataFrame) -> DataFrame:
    per_user = current.select(
        "user_id", "status", "rows", "changed_on",
        elapsed_seconds_double("start_running_time", "end_time").alias("_seconds"),
    ).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("queries"),
        _count_if(F.col("status") == "success").alias("succeeded"),
        _count_if(_failed()).alias("failed"),
        F.sum("rows").alias("total_rows"),
        F.sum("_seconds").alias("total_run_seconds"),
        to_local(F.min("changed_on")).alias("first_query"),
        to_local(F.max("changed_on")).alias("last_query"),
    )
    names = users.select(F.col("id").alias("user_id"), "username")
    return per_user.join(names, "user_id", "left").select(
        "user_id", "username", "queries", "succeeded", "failed", "total_rows", "total_run_seconds",
        "first_query", "last_query")


def user_query_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: queries, outcomes, rows, run time and first and last activity."""
    src = Sources(spark, source_dir)
    return build_user_query_activity(src.current_log(), snapshot(src.users, columns=["id", "username"]))


def build_query_error_rate_by_database(current: DataFrame) -> DataFrame:
    return current.where(F.col("changed_on").isNotNull()) \
        .select("database_id", week_start(_local_date()).alias("week_start"), "status") \
        .groupBy("database_id", "week_start").agg(
            F.count(F.lit(1)).alias("queries"), _count_if(_failed()).alias("failures"),
            _count_if(F.col("status") == "running").alias("still_running")) \
        .withColumn("failure_rate", _ratio("failures", "queries"))


def query_error_rate_by_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure rate per database and local week."""
    return build_query_error_rate_by_database(Sources(spark, source_dir).current_log())


def build_top_error_messages(current: DataFrame, k: int = 20) -> DataFrame:
    first_line = F.regexp_replace(F.regexp_extract("error_message", r"^([^\r\n]*)", 1), r"^[ \t]+|[ \t]+$", "")
    groups = current.where(F.col("error_message").isNotNull()) \
        .select(first_line.alias("first_line"), "user_id", "database_id") \
        .groupBy("first_line").agg(F.count(F.lit(1)).alias("queries"),
                                   F.count_distinct("user_id").alias("users"),
                                   F.count_distinct("database_id").alias("databases"))
    top = groups.orderBy(F.col("queries").desc(), F.col("first_line").asc()).limit(k)
    w = Window.orderBy(F.col("queries").desc(), F.col("first_line").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "first_line", "queries", "users",
                      "databases")


def top_error_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most frequent error messages by first line."""
    return build_top_error_messages(Sources(spark, source_dir).current_log())


def build_slowest_queries_per_database(current: DataFrame, k: int = 10) -> DataFrame:
    runs = current.select("database_id", "id", "user_id", "status",
                          elapsed_seconds_double("start_running_time", "end_time").alias("run_seconds")) \
        .where(F.col("run_seconds").isNotNull())
    w = Window.partitionBy("database_id").orderBy(F.col("run_seconds").desc(), F.col("id").asc())
    return runs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("database_id", F.col("rank").cast("int").alias("rank"), "id", "user_id", "status", "run_seconds")


def slowest_queries_per_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten longest-running queries on each database."""
    return build_slowest_queries_per_database(Sources(spark, source_dir).current_log())


def _successful_runs(current: DataFrame) -> DataFrame:
    return current.where(F.col("status") == "success") \
        .select("database_id", elapsed_seconds_double("start_running_time", "end_time").alias("run_seconds")) \
        .where(F.col("run_seconds").isNotNull())


PERCENTILES = (0.5, 0.95, 0.99)


def exact_percentiles(runs: DataFrame, key: str, value: str, percentiles=PERCENTILES) -> DataFrame:
    """Exact percentiles per ``key``: the value at position p*(n-1), interpolated linearly.

    All rows are numbered in the order of key and value, so each key owns a
    run of numbers and its percentiles are looked up by number.  No task holds
    a whole key, however large.
    """
    numbered = dense_keys(runs.select(key, value), [key, value], "_at")
    groups = numbered.groupBy(key).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    targets = groups.select("*", F.explode(F.array(*[F.lit(p) for p in percentiles])).alias("_p")) \
        .withColumn("_pos", F.col("_p") * (F.col("_n") - 1)).withColumn("_low", F.floor("_pos").cast("bigint"))
    at = lambda place, name: numbered.select(F.col("_at").alias(place), F.col(value).alias(name))
    found = targets.withColumns({"_k0": F.col("_first") + F.col("_low"), "_k1": F.col("_first") + F.least(F.col("_low") + 1, F.col("_n") - 1)}) \
        .join(at("_k0", "_v0"), "_k0").join(at("_k1", "_v1"), "_k1")
    between = F.col("_v0") + (F.col("_pos") - F.col("_low")) * (F.col("_v1") - F.col("_v0"))
    return found.groupBy(key, F.col("_n").alias("queries")).agg(
        *[F.max(F.when(F.col("_p") == p, between)).alias(f"p{int(round(p * 100))}") for p in percentiles])


def build_runtime_percentiles(current: DataFrame, approximate: bool = False) -> DataFrame:
    runs = _successful_runs(current)
    if not approximate:
        return exact_percentiles(runs, "database_id", "run_seconds")
    # Greenwald-Khanna sketches merge map-side; accuracy 10000 bounds rank error at 0.01%.
    pct = F.percentile_approx("run_seconds", [0.5, 0.95, 0.99], 10000)
    return runs.groupBy("database_id").agg(F.count(F.lit(1)).alias("queries"), pct.alias("_p")) \
        .select("database_id", "queries", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                F.col("_p")[2].alias("p99"))


def runtime_percentiles_by_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 run time of successful queries per database (linear interpolation)."""
    return build_runtime_percentiles(Sources(spark, source_dir).current_log())


def approx_runtime_percentiles_by_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 run time per database from mergeable quantile sketches."""
    return build_runtime_percentiles(Sources(spark, source_dir).current_log(), approximate=True)


def build_top_users_by_run_time(current: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    seconds = elapsed_seconds_double("start_running_time", "end_time")
    per_user = current.where(F.col("user_id").isNotNull()) \
        .select("user_id", F.when(seconds > 0, seconds).alias("_counted")) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("queries"),
                                F.sum("_counted").alias("total_run_seconds"),
                                F.count("_counted").alias("_n")) \
        .where(F.col("_n") > 0)
    top = per_user.orderBy(F.col("total_run_seconds").desc(), F.col("user_id").asc()).limit(k)
    names = users.select(F.col("id").alias("user_id"), "username")
    w = Window.orderBy(F.col("total_run_seconds").desc(), F.col("user_id").asc())
    return top.join(names, "user_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "username", "queries", "total_run_seconds")


def top_users_by_run_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty users whose queries ran longest in total."""
    src = Sources(spark, source_dir)
    return build_top_users_by_run_time(src.current_log(), snapshot(src.users, columns=["id", "username"]))


def build_limit_hit_rate_by_database(current: DataFrame) -> DataFrame:
    lf = F.col("limiting_factor")
    return current.where(F.col("status") == "success").groupBy("database_id").agg(
        F.count(F.lit(1)).alias("queries"),
        _count_if(F.col("limit").isNotNull()).alias("with_limit"),
        _count_if(lf.isin(*LIMITING_FACTORS)).alias("limited"),
        _count_if(lf.isNull() | (lf == "UNKNOWN")).alias("unknown"),
    ).withColumn("limited_share", _ratio("limited", "queries"))


def limit_hit_rate_by_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often successful queries were cut off by a row limit, per database."""
    return build_limit_hit_rate_by_database(Sources(spark, source_dir).current_log())


def build_ctas_usage(current: DataFrame) -> DataFrame:
    return current.where(F.col("select_as_cta") == F.lit(True)).groupBy("database_id", "tmp_schema_name").agg(
        F.count(F.lit(1)).alias("queries"),
        _count_if(F.col("select_as_cta_used") == F.lit(True)).alias("used"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("tmp_table_name").alias("tables"),
    )


def ctas_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create-table-as-select queries per database and target schema."""
    return build_ctas_usage(Sources(spark, source_dir).current_log())


def build_schema_usage(current: DataFrame) -> DataFrame:
    return current.groupBy("database_id", "schema").agg(
        F.count(F.lit(1)).alias("queries"), F.count_distinct("user_id").alias("users"),
        _count_if(F.col("status") == "success").alias("succeeded"))


def schema_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries, users and successes per database and schema."""
    return build_schema_usage(Sources(spark, source_dir).current_log())


def build_repeated_query_texts(current: DataFrame) -> DataFrame:
    return current.where(F.col("sql").isNotNull()) \
        .select(sqltext.normalize_sql("sql").alias("normalized_sql"), "user_id", "database_id") \
        .groupBy("normalized_sql").agg(
            F.count(F.lit(1)).alias("queries"), F.count_distinct("user_id").alias("users"),
            F.count_distinct("database_id").alias("databases")) \
        .where(F.col("queries") >= 2) \
        .withColumn("text_length", F.length("normalized_sql").cast("int"))


def repeated_query_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL texts run by two or more queries, after normalizing case and white space."""
    return build_repeated_query_texts(Sources(spark, source_dir).current_log())


def _flag_counts() -> list[Column]:
    return [_count_if(F.col(f)).alias(f) for f in sqltext.FEATURE_FLAGS]


def build_user_sql_feature_profile(current: DataFrame) -> DataFrame:
    """``current`` holds user_id and the flag columns (see ``current_flags``)."""
    return current.groupBy("user_id").agg(F.count(F.lit(1)).alias("queries"), *_flag_counts())


def current_flags(log: DataFrame, *columns) -> DataFrame:
    """Current versions with the 11 flags of the lower-cased executed SQL, computed before the shuffle."""
    return current_values(log, *columns, *sqltext.feature_flags(F.lower("executed_sql")))


def user_sql_feature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: queries using each SQL feature."""
    return build_user_sql_feature_profile(current_flags(Sources(spark, source_dir).query_log, "user_id"))


def build_sql_feature_adoption_monthly(current: DataFrame) -> DataFrame:
    """``current`` holds changed_on and the flag columns (see ``current_flags``)."""
    return current.where(F.col("changed_on").isNotNull()) \
        .select(month_start(_local_date()).alias("month_start"), *sqltext.FEATURE_FLAGS) \
        .groupBy("month_start").agg(F.count(F.lit(1)).alias("queries"), *_flag_counts())


def sql_feature_adoption_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local month: queries using each SQL feature."""
    return build_sql_feature_adoption_monthly(current_flags(Sources(spark, source_dir).query_log))


def build_weekly_active_users(current: DataFrame) -> DataFrame:
    active = current.where(F.col("user_id").isNotNull() & F.col("changed_on").isNotNull()) \
        .select("user_id", week_start(_local_date()).alias("week_start"))
    weekly = active.groupBy("week_start").agg(F.count_distinct("user_id").alias("active_users"),
                                               F.count(F.lit(1)).alias("queries"))
    first = active.groupBy("user_id").agg(F.min("week_start").alias("week_start")) \
        .groupBy("week_start").agg(F.count(F.lit(1)).alias("new_users"))
    return weekly.join(first, "week_start", "left").select(
        "week_start", "active_users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"), "queries")


def weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly active users and how many were active for the first time that week."""
    return build_weekly_active_users(Sources(spark, source_dir).current_log())


def build_stuck_running_queries(current: DataFrame, log_end=DEFAULT_LOG_END) -> DataFrame:
    end = ntz_literal(log_end)
    cutoff = F.timestamp_add("DAY", F.lit(-1), end)
    stuck = current.where((F.col("status") == "running") & (F.col("changed_on") < cutoff))
    return stuck.select(
        "id", "user_id", "database_id", "progress", to_local("changed_on").alias("changed_on"),
        (F.timestamp_diff("MICROSECOND", F.col("changed_on"), end).cast("double") / F.lit(3.6e9)).alias("hours_stuck"))


def stuck_running_queries(spark: SparkSession, source_dir: str, log_end=DEFAULT_LOG_END) -> DataFrame:
    """Queries still running more than a day before the end of the log."""
    return build_stuck_running_queries(Sources(spark, source_dir).current_log(), log_end)


def build_inactive_users(log: DataFrame, users: DataFrame, log_end=DEFAULT_LOG_END, days: int = 30) -> DataFrame:
    cutoff = F.timestamp_add("DAY", F.lit(-days), ntz_literal(log_end))
    per_user = log.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("changed_on").alias("_last"),
        F.max(F.when(F.col("changed_on") >= cutoff, F.lit(1))).alias("_recent"))
    candidates = users.where(F.col("active") == F.lit(True)).select("id", "username").distinct()
    joined = candidates.join(per_user, candidates["id"] == per_user["user_id"], "left")
    return joined.where(F.col("_recent").isNull()).select("id", "username", to_local("_last").alias("last_query"))


def inactive_users(spark: SparkSession, source_dir: str, log_end=DEFAULT_LOG_END) -> DataFrame:
    """Active accounts with no query in the 30 days before the end of the log."""
    src = Sources(spark, source_dir)
    return build_inactive_users(src.query_log, snapshot(src.users, columns=["id", "username", "active"]), log_end)


def build_query_feed_latency(log: DataFrame) -> DataFrame:
    lag = F.timestamp_diff("MICROSECOND", F.col("changed_on"), F.col("extracted_at")).cast("double") / F.lit(1e6)
    # Identical rows share their fingerprint, landing day and lag; only those cross the shuffle.
    rows = log.select(row_fingerprint(log).alias("_row"), F.to_date("extracted_at").alias("landed_date"),
                      lag.alias("_lag"))
    per_row = rows.groupBy("_row", "landed_date", "_lag").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("landed_date").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_lag") > 3600, F.col("_n")).otherwise(F.lit(0))).alias("late_rows"),
        F.sum(F.col("_n") - 1).alias("redelivered"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def query_feed_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: rows landed, late rows, re-deliveries and the worst lag."""
    return build_query_feed_latency(Sources(spark, source_dir).query_log)


# Chart and dataset reports ------------------------------------------------------------


def build_charts_by_type(charts: DataFrame, labels: DataFrame) -> DataFrame:
    per_type = charts.groupBy("viz_type").agg(
        F.count_distinct("id").alias("charts"), F.count_distinct("created_by_fk").alias("creators"),
        F.count_distinct("datasource_id").alias("datasets"))
    return label_codes(per_type, "viz_type", labels, "chart_type_name").select(
        "viz_type", "chart_type_name", "charts", "creators", "datasets")


def charts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charts, creators and datasets per chart type, with the type's display label."""
    charts = snapshot(Sources(spark, source_dir).charts, columns=["id", "viz_type", "created_by_fk", "datasource_id"])
    return build_charts_by_type(charts, chart_type_labels(spark))


def build_charts_by_creator(charts: DataFrame, users: DataFrame) -> DataFrame:
    roles = charts.select(F.col("created_by_fk").alias("user_id"), F.col("id").alias("_created"),
                          F.lit(None).cast("bigint").alias("_changed")) \
        .unionByName(charts.select(F.col("changed_by_fk").alias("user_id"), F.lit(None).cast("bigint").alias("_created"),
                                   F.col("id").alias("_changed")))
    per_user = roles.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("_created").alias("created"), F.count_distinct("_changed").alias("last_changed"))
    names = users.select(F.col("id").alias("user_id"), "username")
    return per_user.join(names, "user_id", "left").select("user_id", "username", "created", "last_changed")


def charts_by_creator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: charts created and charts last changed."""
    src = Sources(spark, source_dir)
    return build_charts_by_creator(snapshot(src.charts, columns=["id", "created_by_fk", "changed_by_fk"]),
                                   snapshot(src.users, columns=["id", "username"]))


def build_dataset_chart_usage(datasets: DataFrame, charts: DataFrame) -> DataFrame:
    per_dataset = charts.where(F.col("datasource_type") == "table").groupBy("datasource_id").agg(
        F.count_distinct("id").alias("_charts"), F.count_distinct("viz_type").alias("_types"))
    ds = datasets.select(F.col("id").alias("dataset_id"), "table_name", "database_id")
    return ds.join(per_dataset, ds["dataset_id"] == per_dataset["datasource_id"], "left").select(
        "dataset_id", "table_name", "database_id",
        F.coalesce("_charts", F.lit(0)).cast("bigint").alias("charts"),
        F.coalesce("_types", F.lit(0)).cast("bigint").alias("chart_types"))


def dataset_chart_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charts and chart types per dataset, datasets without charts included."""
    src = Sources(spark, source_dir)
    return build_dataset_chart_usage(snapshot(src.datasets, columns=["id", "table_name", "database_id"]),
                                     snapshot(src.charts, columns=["id", "datasource_id", "datasource_type", "viz_type"]))


def build_database_usage_summary(databases: DataFrame, current: DataFrame, datasets: DataFrame,
                                 charts: DataFrame) -> DataFrame:
    q = current.groupBy("database_id").agg(F.count(F.lit(1)).alias("_queries"),
                                            F.count_distinct("user_id").alias("_users"))
    ds = datasets.select(F.col("id").alias("_ds"), F.col("database_id"))
    d = ds.groupBy("database_id").agg(F.count_distinct("_ds").alias("_datasets"))
    c = charts.where(F.col("datasource_type") == "table").select(F.col("id").alias("_chart"), "datasource_id") \
        .join(ds, F.col("datasource_id") == F.col("_ds")) \
        .groupBy("database_id").agg(F.count_distinct("_chart").alias("_charts"))
    base = databases.select(F.col("id").alias("database_id"), "database_name")
    out = base.join(q, "database_id", "left").join(d, "database_id", "left").join(c, "database_id", "left")
    zero = lambda c_: F.coalesce(F.col(c_), F.lit(0)).cast("bigint")
    return out.select("database_id", "database_name", zero("_queries").alias("queries"),
                      zero("_users").alias("users"), zero("_datasets").alias("datasets"),
                      zero("_charts").alias("charts"))


def database_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per database connection: queries and users, datasets on it and charts on those datasets."""
    src = Sources(spark, source_dir)
    return build_database_usage_summary(
        snapshot(src.databases, columns=["id", "database_name"]), src.current_log(),
        snapshot(src.datasets, columns=["id", "database_id"]),
        snapshot(src.charts, columns=["id", "datasource_type", "datasource_id"]))


def build_virtual_vs_physical_datasets(datasets: DataFrame) -> DataFrame:
    virtual = F.col("is_sqllab_view") == F.lit(True)
    templated = F.coalesce(F.col("sql").rlike(sqltext.TEMPLATE_PATTERNS["has_params"]), F.lit(False))
    return datasets.groupBy("database_id").agg(
        F.count_distinct("id").alias("datasets"),
        F.count_distinct(F.when(virtual, F.col("id"))).alias("virtual"),
        F.count_distinct(F.when(~F.coalesce(virtual, F.lit(False)), F.col("id"))).alias("physical"),
        F.count_distinct(F.when(F.col("sql").isNotNull(), F.col("id"))).alias("with_sql"),
        F.count_distinct(F.when(templated, F.col("id"))).alias("templated"))


def virtual_vs_physical_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical, virtual, SQL-backed and templated datasets per database."""
    return build_virtual_vs_physical_datasets(
        snapshot(Sources(spark, source_dir).datasets, columns=["id", "database_id", "is_sqllab_view", "sql"]))


def build_chart_edit_activity(charts: DataFrame) -> DataFrame:
    created = charts.where(F.col("created_on").isNotNull()) \
        .select(month_start(F.to_date(to_local("created_on"))).alias("month_start"), "id") \
        .groupBy("month_start").agg(F.count_distinct("id").alias("created"))
    later = F.col("changed_on") > F.col("created_on")
    edited = charts.where(F.col("changed_on").isNotNull()) \
        .select(month_start(F.to_date(to_local("changed_on"))).alias("month_start"),
                F.when(later, F.col("id")).alias("id"), F.when(later, F.col("changed_by_fk")).alias("changed_by_fk")) \
        .groupBy("month_start").agg(F.count_distinct("id").alias("edited"),
                                    F.count_distinct("changed_by_fk").alias("editors"))
    out = created.join(edited, "month_start", "full_outer")
    zero = lambda c_: F.coalesce(F.col(c_), F.lit(0)).cast("bigint")
    return out.select("month_start", zero("created").alias("created"), zero("edited").alias("edited"),
                      zero("editors").alias("editors"))


def chart_edit_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local month: charts created and charts last edited, with distinct editors."""
    return build_chart_edit_activity(snapshot(Sources(spark, source_dir).charts,
                                              columns=["id", "created_on", "changed_on", "changed_by_fk"]))


def build_content_without_owner(users: DataFrame, datasets: DataFrame, charts: DataFrame) -> DataFrame:
    """``users`` holds all extracts; the other two the latest one."""
    accounts = users.withColumn("_latest", F.col("extract_date") == latest_extract_date(users)).groupBy("id").agg(
        F.max("_latest").alias("_present"),
        F.coalesce(F.max(F.col("_latest") & F.col("active")), F.lit(False)).alias("_current"))
    used = charts.where(F.col("datasource_type") == "table").groupBy("datasource_id").agg(F.count_distinct("id").alias("_charts"))
    columns = ["asset_type", "asset_id", "asset_name", "created_by_fk", "changed_by_fk", "dependent_charts"]
    sets = datasets.join(used, datasets["id"] == used["datasource_id"], "left").select(
        F.lit("dataset").alias("asset_type"), F.col("id").alias("asset_id"), F.col("table_name").alias("asset_name"),
        "created_by_fk", "changed_by_fk", F.coalesce("_charts", F.lit(0)).cast("bigint").alias("dependent_charts"))
    pictures = charts.select(
        F.lit("chart").alias("asset_type"), F.col("id").alias("asset_id"), F.col("slice_name").alias("asset_name"),
        "created_by_fk", "changed_by_fk", F.lit(0).cast("bigint").alias("dependent_charts"))
    owner = accounts.select(F.col("id").alias("created_by_fk"), "_present", "_current")
    successor = accounts.where("_current").select(F.col("id").alias("changed_by_fk"), F.col("id").alias("successor_id"))
    state = F.when(F.col("created_by_fk").isNull(), "none").when(F.col("_present").isNull(), "unknown") \
        .when(F.col("_present"), "inactive").otherwise("deleted")
    return sets.unionByName(pictures).select(columns).join(owner, "created_by_fk", "left") \
        .where(~F.coalesce("_current", F.lit(False))).join(successor, "changed_by_fk", "left").select(
            "asset_type", "asset_id", "asset_name", F.col("created_by_fk").alias("owner_id"), state.alias("owner_state"),
            "successor_id", "dependent_charts")


def content_without_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datasets and charts whose creator has left or was deactivated, with a possible successor.

    The successor is whoever changed the item last, if that account is still
    in use.  Dependent charts show what a dataset without an owner puts at risk.
    """
    src = Sources(spark, source_dir)
    return build_content_without_owner(
        src.users.select("id", "active", "extract_date"),
        snapshot(src.datasets, columns=["id", "table_name", "created_by_fk", "changed_by_fk"]),
        snapshot(src.charts, columns=["id", "slice_name", "datasource_type", "datasource_id", "created_by_fk", "changed_by_fk"]))

"""Time-ordered activity analyses of the query log: retries, sessions, concurrency.

Each one is exact and avoids pairing queries with each other:

* retries compare a failure with per-(user, text, database, 10-minute bucket)
  minimum and maximum start times, so a script re-running the same SQL all
  day is pre-aggregated instead of self-joined;
* sessions are split inside (user, hour) buckets first, and only each
  bucket's first and last pieces are chained per user afterwards;
* concurrency is a sweep line whose running count restarts every UTC hour
  from the net count carried in from earlier hours, so no task sees more than
  one database-hour of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.functions import sqltext
from usagemart.functions.timefmt import elapsed_seconds_decimal, epoch_ms_to_utc, month_start
from usagemart.sources.tables import Sources, current_values

FAILED_STATUSES = ("failed", "timed_out")
RETRY_WINDOW_MS = 600_000
SESSION_GAP_MS = 1_800_000
SESSION_BUCKET_MS = 3_600_000
DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def build_failed_query_retries(current: DataFrame, window_ms: int = RETRY_WINDOW_MS) -> DataFrame:
    """Per user: failures, and how many were retried with the same SQL within ``window_ms``.

    ``current`` holds user_id, database_id, status, start_time and ``_text``,
    a key of the normalized SQL (see ``normalized_text_key``).

    A failure at t is retried when the same user ran the same normalized SQL on
    the same database at some s with t < s <= t + window_ms.  With buckets of
    width window_ms, such an s lies in t's bucket (then max start of that
    bucket > t) or in the next one (then min start of that bucket <= t + window_ms).
    """
    width = F.lit(window_ms).cast("decimal(20,6)")
    runs = current.where(F.col("user_id").isNotNull() & F.col("_text").isNotNull() & F.col("start_time").isNotNull()) \
        .select("user_id", "database_id", "status", "start_time", "_text",
                F.floor(F.col("start_time") / width).cast("bigint").alias("_bucket"))
    key = ["user_id", "database_id", "_text"]
    spans = runs.groupBy(*key, "_bucket").agg(F.min("start_time").alias("_min"), F.max("start_time").alias("_max"))
    failures = runs.where(F.col("status").isin(*FAILED_STATUSES))
    same = spans.select(*key, "_bucket", F.col("_max").alias("_same_max"))
    following = spans.select(*key, (F.col("_bucket") - 1).alias("_bucket"), F.col("_min").alias("_next_min"))
    checked = failures.join(same, key + ["_bucket"], "left").join(following, key + ["_bucket"], "left")
    retried = F.coalesce(F.col("_same_max") > F.col("start_time"), F.lit(False)) | \
        F.coalesce(F.col("_next_min") <= F.col("start_time") + width, F.lit(False))
    # Database ids are never NULL in the log, so the equi-joins above match every key.
    return checked.groupBy("user_id").agg(F.count(F.lit(1)).alias("failures"),
                                          F.count(F.when(retried, 1)).alias("retried")) \
        .withColumn("retry_share", F.col("retried").cast("double") / F.col("failures").cast("double"))


def normalized_text_key(sql: str = "sql"):
    """A fixed-size key of the normalized SQL text: SHA-256 plus the length.

    Joining and grouping on it moves 70 bytes per row instead of texts of up
    to tens of kilobytes.
    """
    norm = sqltext.normalize_sql(sql)
    return F.when(norm.isNotNull(), F.concat(F.sha2(norm, 256), F.lit(":"), F.length(norm).cast("string")))


def failed_query_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: failed queries and how many were retried with the same SQL within ten minutes."""
    log = Sources(spark, source_dir).query_log
    current = current_values(log, "user_id", "database_id", "status", "start_time",
                             normalized_text_key().alias("_text"))
    return build_failed_query_retries(current)


def build_user_query_sessions(current: DataFrame, gap_ms: int = SESSION_GAP_MS,
                              bucket_ms: int = SESSION_BUCKET_MS) -> DataFrame:
    """Sessions per user: a gap of more than ``gap_ms`` between query starts opens a new one.

    Two levels, so no task holds more than one user-hour of queries:

    1. Within each (user, hour) bucket, starts are split at gaps into
       sub-sessions (a window over the bucket).  Consecutive sub-sessions of a
       bucket are more than ``gap_ms`` apart by construction, so only a
       bucket's first and last sub-sessions can join a neighbouring bucket.
    2. Those boundary sub-sessions - at most two per user-hour - are chained
       per user across buckets; the inner sub-sessions are final as they are.
    """
    failed = F.col("status").isin(*FAILED_STATUSES)
    runs = current.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()) \
        .select("user_id", "id", "start_time", failed.alias("_failed"),
                F.floor(F.col("start_time") / F.lit(bucket_ms)).cast("bigint").alias("_bucket"))
    gap = F.lit(gap_ms).cast("decimal(20,6)")
    w1 = Window.partitionBy("user_id", "_bucket").orderBy("start_time", "id")
    opened = (F.lag("start_time").over(w1).isNull()
              | ((F.col("start_time") - F.lag("start_time").over(w1)) > gap)).cast("int")
    numbered = runs.withColumn("_open", opened) \
        .withColumn("_sub", F.sum("_open").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    subs = numbered.groupBy("user_id", "_bucket", "_sub").agg(
        F.min("start_time").alias("session_start"), F.max("start_time").alias("session_end"),
        F.count(F.lit(1)).alias("queries"), F.count(F.when(F.col("_failed"), 1)).alias("failures"))
    last_sub = F.max("_sub").over(Window.partitionBy("user_id", "_bucket"))
    subs = subs.withColumn("_edge", (F.col("_sub") == 1) | (F.col("_sub") == last_sub))
    inner = subs.where(~F.col("_edge")).select("user_id", "session_start", "session_end", "queries", "failures")
    edges = subs.where(F.col("_edge"))
    w2 = Window.partitionBy("user_id").orderBy("session_start")
    chained = edges.withColumn(
        "_open", (F.lag("session_end").over(w2).isNull()
                  | ((F.col("session_start") - F.lag("session_end").over(w2)) > gap)).cast("int")) \
        .withColumn("_chain", F.sum("_open").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = chained.groupBy("user_id", "_chain").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("queries").cast("bigint").alias("queries"), F.sum("failures").cast("bigint").alias("failures"))
    return inner.unionByName(merged.drop("_chain"))


def user_query_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each user's query starts, split by gaps of more than 30 minutes."""
    return build_user_query_sessions(Sources(spark, source_dir).current_log())


def build_query_concurrency_peak(current: DataFrame) -> DataFrame:
    """Peak number of running queries per database and UTC day, and when it first held.

    Intervals are [start_running_time, end_time).  Events (+1 at a start, -1
    at an end) are grouped by database and UTC hour.  The count carried into
    an hour is the net of all earlier days (a prefix over one row per
    database-day) plus the net of the earlier hours of its day (at most 23
    rows); a running sum within the hour gives the count at each event time,
    so no task sees more than one database-hour of events.  Midnight of each
    event day is a candidate with the count carried into the day.  Days
    covered by a long query without any event of their own get the count left
    at the end of the previous event day, from midnight.
    """
    as_bucket = lambda t, width: F.floor(t / F.lit(width)).cast("bigint")
    iv = current.where(F.col("start_running_time").isNotNull() & F.col("end_time").isNotNull()
                       & (F.col("end_time") > F.col("start_running_time"))) \
        .select("database_id", F.col("start_running_time").alias("_s"), F.col("end_time").alias("_e"))
    events = iv.select("database_id", F.col("_s").alias("_t"), F.lit(1).alias("_d")) \
        .unionByName(iv.select("database_id", F.col("_e").alias("_t"), F.lit(-1).alias("_d"))) \
        .withColumn("_day", as_bucket(F.col("_t"), DAY_MS)).withColumn("_hour", as_bucket(F.col("_t"), HOUR_MS))
    day_start = (F.col("_day") * F.lit(DAY_MS)).cast("decimal(20,6)")
    per_day = events.groupBy("database_id", "_day").agg(
        F.sum("_d").alias("_net"), F.sum(F.when(F.col("_t") == day_start, F.col("_d")).otherwise(0)).alias("_at_midnight"))
    w_days = Window.partitionBy("database_id").orderBy("_day")
    days = per_day.select(
        "database_id", "_day", "_net", "_at_midnight",
        F.coalesce(F.sum("_net").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry_day"),
        F.lead("_day").over(w_days).alias("_next_day"))
    per_hour = events.groupBy("database_id", "_day", "_hour").agg(F.sum("_d").alias("_hour_net"))
    w_hours = Window.partitionBy("database_id", "_day").orderBy("_hour")
    hours = per_hour.join(days.select("database_id", "_day", "_carry_day"), ["database_id", "_day"]).select(
        "database_id", "_hour",
        (F.col("_carry_day") + F.coalesce(F.sum("_hour_net").over(w_hours.rowsBetween(Window.unboundedPreceding, -1)),
                                          F.lit(0))).alias("_carry_hour"))
    w_in_hour = Window.partitionBy("database_id", "_hour").orderBy("_t") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_events = events.withColumn("_run", F.sum("_d").over(w_in_hour)) \
        .join(hours, ["database_id", "_hour"]) \
        .select("database_id", "_day", "_t", (F.col("_carry_hour") + F.col("_run")).alias("_count"))
    at_midnight = days.select("database_id", "_day", day_start.alias("_t"),
                              (F.col("_carry_day") + F.col("_at_midnight")).alias("_count"))
    peaks = at_events.unionByName(at_midnight).groupBy("database_id", "_day").agg(
        F.max(F.struct("_count", (-F.col("_t")).alias("_neg_t"))).alias("_best"))
    event_days = peaks.select("database_id", "_day", F.col("_best._count").alias("peak_running"),
                              (-F.col("_best._neg_t")).alias("peak_at"))
    # Days strictly between two event days keep the count left at the end of the earlier day.
    left = F.col("_carry_day") + F.col("_net")
    gap_days = days.where((left > 0) & (F.col("_next_day") > F.col("_day") + 1)) \
        .select("database_id", F.explode(F.sequence(F.col("_day") + 1, F.col("_next_day") - 1)).alias("_day"),
                left.alias("peak_running")) \
        .withColumn("peak_at", day_start)
    out = event_days.unionByName(gap_days).where(F.col("peak_running") > 0)
    return out.select("database_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int")).alias("day"),
                      F.col("peak_running").cast("bigint").alias("peak_running"),
                      F.col("peak_at").cast("decimal(20,6)").alias("peak_at"))


def query_concurrency_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak concurrent queries per database and UTC day, with the first instant it held."""
    return build_query_concurrency_peak(Sources(spark, source_dir).current_log())


def build_query_status_transitions(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Status changes between consecutive captured versions of each query, per database.

    Versions are the distinct (id, changed_on, extracted_at, status,
    database_id) rows, ordered per id by changed_on (NULL first), then
    extracted_at, then status (NULL first).  Each consecutive pair whose
    status differs is one transition, counted on the later version's database.

    Two levels, so a query with very many versions is not one task: pairs
    inside an (id, hour of changed_on) bucket come from a window over the
    bucket; pairs across buckets join each bucket's first version to the
    previous bucket's last one, taken with min/max aggregates that Spark
    pre-aggregates map-side.  Versions with NULL changed_on form the first
    bucket of their id.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("changed_on"))
    versions = log.where(F.col("id").isNotNull()) \
        .select("id", "changed_on", "extracted_at", "status", "database_id").distinct() \
        .withColumn("_bucket", F.coalesce(F.floor(micros / F.lit(bucket_ms * 1000)), F.lit(-1)).cast("bigint"))
    order = [F.col("changed_on").asc_nulls_first(), F.col("extracted_at").asc_nulls_first(),
             F.col("status").asc_nulls_first()]
    w1 = Window.partitionBy("id", "_bucket").orderBy(*order)
    inside = versions.select("id", "database_id", F.lag("status").over(w1).alias("from_status"),
                             F.col("status").alias("to_status"), F.row_number().over(w1).alias("_n")) \
        .where(F.col("_n") > 1).drop("_n")
    # A sortable form of the version order: within one bucket changed_on is all NULL or all set.
    key = F.struct(F.coalesce(F.col("changed_on"), epoch).alias("c"), F.col("extracted_at").alias("e"),
                   F.col("status").isNotNull().alias("has_status"), F.coalesce(F.col("status"), F.lit("")).alias("s"),
                   F.col("status").alias("status"), F.col("database_id").alias("database_id"))
    edges = versions.groupBy("id", "_bucket").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    w2 = Window.partitionBy("id").orderBy("_bucket")
    across = edges.select("id", F.col("_first.database_id").alias("database_id"),
                          F.lag("_last.status").over(w2).alias("from_status"),
                          F.col("_first.status").alias("to_status"), F.row_number().over(w2).alias("_n")) \
        .where(F.col("_n") > 1).drop("_n")
    moved = inside.unionByName(across).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("database_id", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("queries"))


def query_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How queries move between statuses across captured versions, per database."""
    return build_query_status_transitions(Sources(spark, source_dir).query_log)


def build_database_cost_shares(current: DataFrame) -> DataFrame:
    """Busy seconds of each database, shared out per UTC month among the users whose queries ran.

    Running queries split every instant equally.  Each query is cut at full
    hours, at most 278 times as longer ones don't count.  Within a
    database-hour, one sorted pass adds up what a single query would have got
    since the hour began; a piece gets the value at its end less that at its
    start.  Events are summed per user and instant before they are shuffled,
    and queries are never paired.
    """
    start, end, hour = F.col("start_running_time"), F.col("end_time"), F.lit(HOUR_MS)
    runs = current.where((end > start) & elapsed_seconds_decimal(start, end).isNotNull()).select("database_id", "user_id", start.alias("_s"), end.alias("_e"))
    first, last = F.floor(F.col("_s") / hour).cast("bigint"), F.ceil(F.col("_e") / hour).cast("bigint") - 1
    pieces = runs.select("*", first.alias("_first"), F.explode(F.sequence(first, last)).alias("_hour"))
    edge = lambda number: (number * hour).cast("decimal(20,6)")
    month = lambda number: month_start(F.to_date(epoch_ms_to_utc(edge(number))))
    enters = (F.col("_hour") == F.col("_first")) | (month(F.col("_hour")) != month(F.col("_hour") - 1))
    events = pieces.select("database_id", "user_id", "_hour", F.explode(F.array(
        F.struct(F.greatest("_s", edge(F.col("_hour"))).alias("t"), F.lit(1).alias("started"), enters.cast("int").alias("entered")),
        F.struct(F.least("_e", edge(F.col("_hour") + 1)).alias("t"), F.lit(-1).alias("started"), F.lit(0).alias("entered")))).alias("_event"))
    changes = events.groupBy("database_id", "_hour", "_event.t", "user_id").agg(F.sum("_event.started").alias("_started"), F.sum("_event.entered").alias("_entered"))
    in_order = Window.partitionBy("database_id", "_hour").orderBy("t")
    until_now = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = changes.withColumn("_running", F.sum("_started").over(until_now)).withColumns({
        "_before": F.lag("_running").over(in_order), "_gap": (F.col("t") - F.lag("t").over(in_order)).cast("double") / 1000})
    each = F.when(F.col("_before") > 0, F.col("_gap") / F.col("_before")).otherwise(0.0)
    return swept.withColumn("_each", F.sum(each).over(until_now)).groupBy("database_id", month(F.col("_hour")).alias("month"), "user_id").agg(
        F.sum("_entered").alias("queries"), F.sum(-F.col("_started") * F.col("_each")).alias("busy_seconds"))


def database_cost_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """What share of each database's busy time every user caused, per month."""
    log = Sources(spark, source_dir).query_log
    return build_database_cost_shares(current_values(log, "database_id", "user_id", "start_running_time", "end_time"))

-- Queries, users and failures per local weekday (1 = Monday) and hour of query start.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
starts AS (
    SELECT (make_timestamp(CAST(floor(start_time * 1000) AS BIGINT)) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS local_ts,
           user_id, status
    FROM cur WHERE start_time IS NOT NULL
)
SELECT CAST(isodow(local_ts) AS INTEGER) AS weekday, CAST(hour(local_ts) AS INTEGER) AS hour, count(*) AS queries,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE status IN ('failed', 'timed_out')) AS failures
FROM starts GROUP BY 1, 2

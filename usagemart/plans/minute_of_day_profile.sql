-- Executions and distinct local days per minute-of-day key of the local changed_on.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
k AS (
    SELECT (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS local_ts FROM cur
)
SELECT CAST(coalesce(hour(local_ts) * 60 + minute(local_ts) + 1, 0) AS BIGINT) AS sk_time,
       CASE WHEN local_ts IS NULL THEN NULL ELSE strftime(local_ts, '%H:%M') END AS nk_time,
       count(*) AS executions, count(DISTINCT CAST(local_ts AS DATE)) AS distinct_days
FROM k GROUP BY 1, 2

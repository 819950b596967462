-- Failure rate per database and local week (weeks start on Monday).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
w AS (
    SELECT database_id, status,
           CAST(date_trunc('week', CAST((changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)) AS DATE) AS week_start
    FROM cur WHERE changed_on IS NOT NULL
)
SELECT database_id, week_start, count(*) AS queries,
       count(*) FILTER (WHERE status IN ('failed', 'timed_out')) AS failures,
       count(*) FILTER (WHERE status = 'running') AS still_running,
       CAST(count(*) FILTER (WHERE status IN ('failed', 'timed_out')) AS DOUBLE) / count(*) AS failure_rate
FROM w GROUP BY 1, 2

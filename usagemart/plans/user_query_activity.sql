-- Per user: queries, outcomes, rows, run time and first and last activity.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
users AS (SELECT DISTINCT id, username FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users))
SELECT c.user_id, u.username, count(*) AS queries,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status IN ('failed', 'timed_out')) AS failed,
       CAST(sum("rows") AS BIGINT) AS total_rows,
       sum(CAST((end_time - start_running_time) AS DOUBLE) / 1000.0) AS total_run_seconds,
       (min(changed_on) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS first_query,
       (max(changed_on) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS last_query
FROM cur c LEFT JOIN users u ON u.id = c.user_id
GROUP BY c.user_id, u.username

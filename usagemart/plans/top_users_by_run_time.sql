-- The twenty users whose queries ran longest in total (positive run times only).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
users AS (SELECT DISTINCT id, username FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users)),
per_user AS (
    SELECT user_id, count(*) AS queries,
           sum(CASE WHEN (end_time - start_running_time) > 0 THEN CAST((end_time - start_running_time) * 0.001 AS DOUBLE) END) AS total_run_seconds,
           count(CASE WHEN (end_time - start_running_time) > 0 THEN 1 END) AS counted
    FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
),
top AS (SELECT * FROM per_user WHERE counted > 0 ORDER BY total_run_seconds DESC, user_id ASC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY t.total_run_seconds DESC, t.user_id ASC) AS INTEGER) AS rank,
       t.user_id, u.username, t.queries, t.total_run_seconds
FROM top t LEFT JOIN users u ON u.id = t.user_id

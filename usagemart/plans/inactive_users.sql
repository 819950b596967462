-- Active accounts with no query in the 30 days before the end of the log.
WITH users AS (
    SELECT DISTINCT id, username, active FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users)
),
per_user AS (
    SELECT user_id, max(changed_on) AS last_changed,
           count(*) FILTER (WHERE changed_on >= TIMESTAMP '2026-02-07 00:00:00') AS recent
    FROM bi_query_log WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.id, u.username, (p.last_changed AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS last_query
FROM users u LEFT JOIN per_user p ON p.user_id = u.id
WHERE u.active AND coalesce(p.recent, 0) = 0

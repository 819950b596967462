-- Weekly active users and how many were active for the first time that week.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
a AS (
    SELECT user_id,
           CAST(date_trunc('week', CAST((changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)) AS DATE) AS week_start
    FROM cur WHERE user_id IS NOT NULL AND changed_on IS NOT NULL
),
firsts AS (SELECT user_id, min(week_start) AS week_start FROM a GROUP BY user_id)
SELECT w.week_start, count(DISTINCT w.user_id) AS active_users,
       (SELECT count(*) FROM firsts f WHERE f.week_start = w.week_start) AS new_users, count(*) AS queries
FROM a w GROUP BY w.week_start

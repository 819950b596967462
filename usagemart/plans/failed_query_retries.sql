-- Per user: failures, and how many were retried with the same normalized SQL within ten minutes.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
n AS (
    SELECT id, user_id, database_id, status, start_time,
           trim(regexp_replace(lower(replace(sql, '-- Note: Unless you save your query, these tabs will NOT persist if you clear your cookies or change browsers.', '')),
                '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]+', ' ', 'g')) AS norm
    FROM cur WHERE user_id IS NOT NULL AND sql IS NOT NULL AND start_time IS NOT NULL
),
f AS (
    SELECT f.id, f.user_id,
           EXISTS (SELECT 1 FROM n o WHERE o.user_id = f.user_id AND o.norm = f.norm AND o.database_id = f.database_id
                   AND o.start_time > f.start_time AND o.start_time <= f.start_time + 600000) AS retried
    FROM n f WHERE f.status IN ('failed', 'timed_out')
)
SELECT user_id, count(*) AS failures, count(*) FILTER (WHERE retried) AS retried,
       CAST(count(*) FILTER (WHERE retried) AS DOUBLE) / count(*) AS retry_share
FROM f GROUP BY user_id

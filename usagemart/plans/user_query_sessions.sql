-- Sessions of each user's query starts; a gap of more than 30 minutes opens a new session.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
r AS (
    SELECT user_id, id, start_time, status,
           lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time, id) AS prev_start
    FROM cur WHERE user_id IS NOT NULL AND start_time IS NOT NULL
),
s AS (
    SELECT *, sum(CASE WHEN prev_start IS NULL OR start_time - prev_start > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY start_time, id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM r
)
SELECT user_id, min(start_time) AS session_start, max(start_time) AS session_end, count(*) AS queries,
       count(*) FILTER (WHERE status IN ('failed', 'timed_out')) AS failures
FROM s GROUP BY user_id, session_no

-- Queries still running more than a day before the end of the log (2026-03-09 00:00 UTC).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT id, user_id, database_id, progress,
       (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS changed_on,
       CAST(epoch_us(TIMESTAMP '2026-03-09 00:00:00') - epoch_us(changed_on) AS DOUBLE) / 3600000000.0 AS hours_stuck
FROM cur WHERE status = 'running' AND changed_on < TIMESTAMP '2026-03-08 00:00:00'

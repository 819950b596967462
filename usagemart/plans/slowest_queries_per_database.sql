-- The ten longest-running queries on each database.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
r AS (
    SELECT database_id, id, user_id, status, CAST((end_time - start_running_time) * 0.001 AS DOUBLE) AS run_seconds
    FROM cur WHERE end_time IS NOT NULL AND start_running_time IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY database_id ORDER BY run_seconds DESC, id ASC) AS rk FROM r
)
SELECT database_id, CAST(rk AS INTEGER) AS rank, id, user_id, status, run_seconds FROM ranked WHERE rk <= 10

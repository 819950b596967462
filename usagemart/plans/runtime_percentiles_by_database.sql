-- Exact p50, p95 and p99 run time of successful queries per database, interpolated linearly.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
r AS (
    SELECT database_id, CAST((end_time - start_running_time) * 0.001 AS DOUBLE) AS run_seconds
    FROM cur WHERE status = 'success' AND end_time IS NOT NULL AND start_running_time IS NOT NULL
)
SELECT database_id, count(*) AS queries, quantile_cont(run_seconds, 0.5) AS p50,
       quantile_cont(run_seconds, 0.95) AS p95, quantile_cont(run_seconds, 0.99) AS p99
FROM r GROUP BY database_id

-- Busy time per database, month and user: between any two neighbouring starts, ends or turns of the month, the running queries share the time equally.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
runs AS (
    SELECT id, database_id, user_id, start_running_time AS s, end_time AS e FROM cur
    WHERE end_time > start_running_time AND end_time - start_running_time < 999999995
),
turns AS (SELECT CAST(epoch_ms(m) AS DECIMAL(20, 6)) AS t FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 MONTH) AS g(m)),
bounds AS (
    SELECT database_id, s AS t FROM runs UNION SELECT database_id, e FROM runs
    UNION SELECT database_id, t FROM runs JOIN turns ON t > s AND t < e
),
spans AS (SELECT database_id, t AS low, lead(t) OVER (PARTITION BY database_id ORDER BY t) AS high FROM bounds),
running AS (
    SELECT r.database_id, user_id, id, low, (high - low) / 1000 AS seconds, count(*) OVER (PARTITION BY r.database_id, low) AS n
    FROM spans p JOIN runs r ON r.database_id = p.database_id AND r.s <= p.low AND r.e >= p.high
)
SELECT database_id, CAST(date_trunc('month', make_timestamp(CAST(floor(low) AS BIGINT) * 1000)) AS DATE) AS month, user_id,
       count(DISTINCT id) AS queries, sum(CAST(seconds AS DOUBLE) / n) AS busy_seconds
FROM running GROUP BY ALL

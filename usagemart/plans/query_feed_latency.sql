-- Per landing day: rows landed, late rows, re-deliveries and the worst lag.
WITH copies AS (
    SELECT *, count(*) AS n FROM bi_query_log GROUP BY ALL
),
per_row AS (
    SELECT CAST(extracted_at AS DATE) AS landed_date, n,
           CAST(epoch_us(extracted_at) - epoch_us(changed_on) AS DOUBLE) / 1e6 AS lag
    FROM copies
)
SELECT landed_date, CAST(sum(n) AS BIGINT) AS "rows",
       CAST(sum(CASE WHEN lag > 3600 THEN n ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(n - 1) AS BIGINT) AS redelivered, max(lag) AS max_lag_seconds
FROM per_row GROUP BY landed_date

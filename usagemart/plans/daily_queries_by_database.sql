-- Queries, rows and mean run time per database and New York day.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
dbs AS (SELECT DISTINCT id, database_name FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases)),
per_query AS (
    SELECT CAST((changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS local_date,
           database_id, "rows",
           TRY_CAST(round((end_time - start_running_time) * 0.001, 2) AS DECIMAL(8,2)) AS seconds
    FROM cur
)
SELECT p.local_date, p.database_id, d.database_name, count(*) AS executions,
       CAST(sum(p."rows") AS BIGINT) AS total_rows,
       -- exact half-up mean of the per-query values, in cents
       CAST(sign(sum(p.seconds * 100)) * ((2 * abs(CAST(sum(p.seconds * 100) AS HUGEINT)) + count(p.seconds))
            // nullif(2 * count(p.seconds), 0)) / 100.0 AS DECIMAL(8,2)) AS average_execution_time
FROM per_query p LEFT JOIN dbs d ON d.id = p.database_id
GROUP BY p.local_date, p.database_id, d.database_name

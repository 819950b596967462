-- Query fact from the current log with first-load user and database keys and the query dimension's keys.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
users AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users))),
dbs AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases))),
queries AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM cur),
r AS (
    SELECT CAST((c.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS sk_executed_date,
           CAST(coalesce(hour((c.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') * 60 + minute((c.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') + 1, 0) AS BIGINT) AS sk_time,
           coalesce(u.sk, 0) AS sk_superset_user, coalesce(d.sk, 0) AS sk_superset_database,
           coalesce(q.sk, 0) AS sk_superset_query_details, c."rows",
           TRY_CAST(round((c.end_time - c.start_running_time) * 0.001, 2) AS DECIMAL(8,2)) AS seconds
    FROM cur c LEFT JOIN users u ON u.id = c.user_id LEFT JOIN dbs d ON d.id = c.database_id
    LEFT JOIN queries q ON q.id = c.id
)
SELECT sk_executed_date, sk_time, sk_superset_user, sk_superset_database, sk_superset_query_details,
       CAST(sum("rows") AS BIGINT) AS total_rows,
       CAST(sum("rows") // nullif(count("rows"), 0) AS BIGINT) AS average_rows,
       CAST(sign(sum(seconds * 100)) * ((2 * abs(CAST(sum(seconds * 100) AS HUGEINT)) + count(seconds))
            // nullif(2 * count(seconds), 0)) / 100.0 AS DECIMAL(8,2)) AS average_execution_time,
       count(*) AS executions, TIMESTAMP '2026-03-09 08:00:00' AS updated_at
FROM r GROUP BY ALL

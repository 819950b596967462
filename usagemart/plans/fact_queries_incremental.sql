-- Query fact rows appended batch by batch: one per id from its first landing day's newest version.
WITH firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CAST(extracted_at AS DATE) AS landed,
               row_number() OVER (PARTITION BY id ORDER BY CAST(extracted_at AS DATE), changed_on DESC NULLS LAST,
                                  extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
users AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM (SELECT DISTINCT id FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users))),
dbs AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM (SELECT DISTINCT id FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases))),
queries AS (SELECT row_number() OVER (ORDER BY landed, id) AS sk, id FROM firsts)
SELECT CAST((f.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS sk_executed_date,
       CAST(coalesce(hour((f.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') * 60 + minute((f.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') + 1, 0) AS BIGINT) AS sk_time,
       coalesce(u.sk, 0) AS sk_superset_user, coalesce(d.sk, 0) AS sk_superset_database,
       q.sk AS sk_superset_query_details, f."rows" AS total_rows, f."rows" AS average_rows,
       TRY_CAST(round((f.end_time - f.start_running_time) * 0.001, 2) AS DECIMAL(8,2)) AS average_execution_time,
       CAST(1 AS BIGINT) AS executions,
       ((CAST(f.landed AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS updated_at
FROM firsts f LEFT JOIN users u ON u.id = f.user_id LEFT JOIN dbs d ON d.id = f.database_id
JOIN queries q ON q.id = f.id

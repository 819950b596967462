-- The query fact per local date, database and user, with member names and successful executions.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
users AS (SELECT row_number() OVER (ORDER BY id) AS sk, id, username
          FROM (SELECT DISTINCT id, username FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users))),
dbs AS (SELECT row_number() OVER (ORDER BY id) AS sk, id, database_name
        FROM (SELECT DISTINCT id, database_name FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases))),
fact AS (
    SELECT CAST((c.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS sk_executed_date, coalesce(d.sk, 0) AS sk_superset_database,
           coalesce(u.sk, 0) AS sk_superset_user, c."rows", coalesce(c.status = 'success', false) AS ok
    FROM cur c LEFT JOIN users u ON u.id = c.user_id LEFT JOIN dbs d ON d.id = c.database_id
)
SELECT f.sk_executed_date, f.sk_superset_database, f.sk_superset_user, d.database_name, u.username,
       count(*) AS executions, CAST(sum(f."rows") AS BIGINT) AS total_rows,
       count(*) FILTER (WHERE f.ok) AS succeeded
FROM fact f LEFT JOIN dbs d ON d.sk = f.sk_superset_database LEFT JOIN users u ON u.sk = f.sk_superset_user
GROUP BY f.sk_executed_date, f.sk_superset_database, f.sk_superset_user, d.database_name, u.username

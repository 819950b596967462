-- Queries, users and successes per database and schema.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT database_id, "schema", count(*) AS queries, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE status = 'success') AS succeeded
FROM cur GROUP BY database_id, "schema"

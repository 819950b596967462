-- How often successful queries were cut off by a row limit, per database.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT database_id, count(*) AS queries, count("limit") AS with_limit,
       count(*) FILTER (WHERE limiting_factor IN ('QUERY', 'DROPDOWN', 'QUERY_AND_DROPDOWN')) AS limited,
       count(*) FILTER (WHERE limiting_factor IS NULL OR limiting_factor = 'UNKNOWN') AS unknown,
       CAST(count(*) FILTER (WHERE limiting_factor IN ('QUERY', 'DROPDOWN', 'QUERY_AND_DROPDOWN')) AS DOUBLE) / count(*) AS limited_share
FROM cur WHERE status = 'success' GROUP BY database_id

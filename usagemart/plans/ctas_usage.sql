-- Create-table-as-select queries per database and target schema.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT database_id, tmp_schema_name, count(*) AS queries,
       count(*) FILTER (WHERE select_as_cta_used) AS used,
       count(DISTINCT user_id) AS users, count(DISTINCT tmp_table_name) AS tables
FROM cur WHERE select_as_cta GROUP BY database_id, tmp_schema_name

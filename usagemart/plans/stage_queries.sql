-- The current log staged: cleaned lower-case SQL, local changed_on, stamped 2026-03-09 08:00.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT id, user_id, database_id, (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS changed_on, client_id, ctas_method,
       lower(replace(sql, '-- Note: Unless you save your query, these tabs will NOT persist if you clear your cookies or change browsers.', '')) AS sql,
       lower(executed_sql) AS executed_sql, extra_json, limiting_factor, "limit", progress, "rows", "schema",
       select_as_cta, select_as_cta_used, select_sql, sql_editor_id, start_running_time, start_time, end_time,
       status, error_message, tab_name, tmp_schema_name, tmp_table_name, TIMESTAMP '2026-03-09 08:00:00' AS dw_loaded_at
FROM cur

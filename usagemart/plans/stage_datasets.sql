-- The newest dataset extract with localized times, stamped 2026-03-09 08:00.
WITH d AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets))
SELECT id, cache_timeout, created_by_fk, changed_by_fk, (created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS created_on,
       (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS changed_on, database_id, extra, filter_select_enabled, is_featured, is_sqllab_view,
       main_dttm_col, "offset", params, perm, "schema", schema_perm, sql, table_name, template_params, uuid,
       TIMESTAMP '2026-03-09 08:00:00' AS dw_loaded_at
FROM d

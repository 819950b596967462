-- The newest chart extract with localized times, stamped 2026-03-09 08:00.
WITH c AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts))
SELECT id, changed_by_fk, created_by_fk, last_saved_by_fk, (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS changed_on,
       (created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS created_on, (last_saved_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS last_saved_at, datasource_id, datasource_name,
       datasource_type, description, params, perm, query_context, schema_perm, slice_name, uuid, viz_type,
       TIMESTAMP '2026-03-09 08:00:00' AS dw_loaded_at
FROM c

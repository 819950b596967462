-- The newest database-connection extract with localized times, stamped 2026-03-09 08:00.
WITH d AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases))
SELECT id, allow_run_async, cache_timeout, changed_by_fk, (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS changed_on, configuration_method,
       created_by_fk, (created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS created_on, database_name, expose_in_sqllab, extra, force_ctas_schema,
       impersonate_user, select_as_create_table_as, sqlalchemy_uri, TIMESTAMP '2026-03-09 08:00:00' AS dw_loaded_at
FROM d

-- First load of the database dimension: dense keys in id order, renamed columns.
WITH d AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases))
SELECT row_number() OVER (ORDER BY id) AS sk_superset_database, id AS nk_superset_database, database_name,
       false AS is_deleted, allow_run_async, cache_timeout, configuration_method,
       expose_in_sqllab AS is_available_on_sqllab, sqlalchemy_uri, force_ctas_schema AS default_schema_for_ctas,
       (created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS created_on, TIMESTAMP '2026-03-09 08:00:00' AS updated_at
FROM d

-- Chart fact: one row per chart of the newest extract with date, minute, user, database, dataset, type and chart keys.
WITH charts AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts)),
datasets AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets)),
users AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users))),
dbs AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases))),
ds_dim AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM datasets),
chart_dim AS (SELECT row_number() OVER (ORDER BY id) AS sk, id FROM charts),
types AS (
    SELECT row_number() OVER (ORDER BY first_date, viz_type) AS sk_superset_chart_type, viz_type AS nk_superset_chart_type,
           first_date
    FROM (SELECT viz_type, min(extract_date) AS first_date FROM bi_charts WHERE viz_type IS NOT NULL GROUP BY viz_type)
)
SELECT CAST((c.created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS sk_created_date,
       CAST(coalesce(hour((c.created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') * 60 + minute((c.created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') + 1, 0) AS BIGINT) AS sk_created_time,
       CAST((c.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS sk_changed_date,
       CAST(coalesce(hour((c.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') * 60 + minute((c.changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') + 1, 0) AS BIGINT) AS sk_changed_time,
       coalesce(cu.sk, 0) AS sk_created_by_superset_user, coalesce(mu.sk, 0) AS sk_changed_by_superset_user,
       coalesce(db.sk, 0) AS sk_superset_database, coalesce(dd.sk, 0) AS sk_superset_dataset_details,
       coalesce(t.sk_superset_chart_type, 0) AS sk_superset_chart_type, coalesce(cd.sk, 0) AS sk_superset_chart_details,
       CAST(1 AS BIGINT) AS count_of_charts, TIMESTAMP '2026-03-09 08:00:00' AS updated_at
FROM charts c
LEFT JOIN datasets s ON s.id = c.datasource_id
LEFT JOIN users cu ON cu.id = c.created_by_fk
LEFT JOIN users mu ON mu.id = c.changed_by_fk
LEFT JOIN dbs db ON db.id = s.database_id
LEFT JOIN ds_dim dd ON dd.id = c.datasource_id
LEFT JOIN types t ON t.nk_superset_chart_type = c.viz_type
LEFT JOIN chart_dim cd ON cd.id = c.id

-- Physical, virtual, SQL-backed and templated datasets per database.
WITH datasets AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets))
SELECT database_id, count(DISTINCT id) AS datasets,
       count(DISTINCT id) FILTER (WHERE is_sqllab_view) AS virtual,
       count(DISTINCT id) FILTER (WHERE NOT coalesce(is_sqllab_view, false)) AS physical,
       count(DISTINCT id) FILTER (WHERE sql IS NOT NULL) AS with_sql,
       count(DISTINCT id) FILTER (WHERE regexp_matches(sql, '\{\{.+\}\}')) AS templated
FROM datasets GROUP BY database_id

-- Per database connection: queries, users, datasets on it and charts built on those datasets.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
dbs AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases)),
datasets AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets)),
charts AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts))
SELECT d.id AS database_id, d.database_name,
       (SELECT count(*) FROM cur q WHERE q.database_id = d.id) AS queries,
       (SELECT count(DISTINCT user_id) FROM cur q WHERE q.database_id = d.id) AS users,
       (SELECT count(DISTINCT id) FROM datasets s WHERE s.database_id = d.id) AS datasets,
       (SELECT count(DISTINCT c.id) FROM charts c JOIN datasets s ON s.id = c.datasource_id
         WHERE c.datasource_type = 'table' AND s.database_id = d.id) AS charts
FROM dbs d

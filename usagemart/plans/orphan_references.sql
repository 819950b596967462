-- Rows and distinct values of each reference column that point at no id of the newest extract.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
users AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users)),
dbs AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases)),
datasets AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets)),
charts AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts)),
refs AS (
    SELECT 'bi_query_log.user_id' AS reference, user_id AS ref, user_id IN (SELECT id FROM users) AS found FROM cur
    UNION ALL SELECT 'bi_query_log.database_id', database_id, database_id IN (SELECT id FROM dbs) FROM cur
    UNION ALL SELECT 'bi_datasets.created_by_fk', created_by_fk, created_by_fk IN (SELECT id FROM users) FROM datasets
    UNION ALL SELECT 'bi_datasets.database_id', database_id, database_id IN (SELECT id FROM dbs) FROM datasets
    UNION ALL SELECT 'bi_charts.created_by_fk', created_by_fk, created_by_fk IN (SELECT id FROM users) FROM charts
    UNION ALL SELECT 'bi_charts.changed_by_fk', changed_by_fk, changed_by_fk IN (SELECT id FROM users) FROM charts
    UNION ALL SELECT 'bi_charts.datasource_id', datasource_id, datasource_id IN (SELECT id FROM datasets)
              FROM charts WHERE datasource_type = 'table'
)
SELECT reference, count(ref) AS checked, count(*) FILTER (WHERE ref IS NULL) AS null_rows,
       count(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS orphan_rows,
       count(DISTINCT ref) FILTER (WHERE ref IS NOT NULL AND NOT found) AS orphan_ids
FROM refs GROUP BY reference

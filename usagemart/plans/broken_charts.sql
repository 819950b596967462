-- Charts whose dataset or database is no longer in the newest extract.
WITH charts AS (SELECT DISTINCT * FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts)),
datasets AS (SELECT DISTINCT id, database_id FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets)),
databases AS (SELECT DISTINCT id FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases)),
found AS (
    SELECT c.id AS chart_id, slice_name AS chart_name, created_by_fk AS owner_id, datasource_id, d.database_id,
           CASE WHEN datasource_id IS NULL THEN 'no dataset'
                WHEN d.id IS NULL THEN 'dataset missing'
                WHEN d.database_id NOT IN (SELECT id FROM databases) THEN 'database missing' END AS cause
    FROM charts c LEFT JOIN datasets d ON d.id = c.datasource_id
    WHERE datasource_type = 'table')
SELECT chart_id, chart_name, owner_id, cause,
       CASE cause WHEN 'dataset missing' THEN datasource_id WHEN 'database missing' THEN database_id END AS missing_id,
       CASE cause WHEN 'dataset missing' THEN (SELECT max(extract_date) FROM bi_datasets x WHERE x.id = datasource_id)
                  WHEN 'database missing' THEN (SELECT max(extract_date) FROM bi_databases x WHERE x.id = database_id) END AS last_seen
FROM found WHERE cause IS NOT NULL

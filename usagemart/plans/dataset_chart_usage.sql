-- Charts and chart types per dataset, datasets without charts included.
WITH datasets AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets)),
charts AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts))
SELECT d.id AS dataset_id, d.table_name, d.database_id,
       count(DISTINCT c.id) AS charts, count(DISTINCT c.viz_type) AS chart_types
FROM datasets d LEFT JOIN charts c ON c.datasource_id = d.id AND c.datasource_type = 'table'
GROUP BY d.id, d.table_name, d.database_id

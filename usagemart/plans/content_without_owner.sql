-- Datasets and charts whose creator is no current account, with a possible successor.
WITH charts AS (SELECT DISTINCT * FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts)),
datasets AS (SELECT DISTINCT * FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets)),
newest AS (SELECT DISTINCT id, active FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users)),
in_use AS (SELECT DISTINCT id FROM newest WHERE active),
assets AS (
    SELECT 'dataset' AS asset_type, id, table_name AS asset_name, created_by_fk, changed_by_fk,
           (SELECT count(DISTINCT c.id) FROM charts c WHERE c.datasource_type = 'table' AND c.datasource_id = d.id) AS dependent_charts
    FROM datasets d
    UNION ALL
    SELECT 'chart', id, slice_name, created_by_fk, changed_by_fk, 0 FROM charts)
SELECT asset_type, id AS asset_id, asset_name, created_by_fk AS owner_id,
       CASE WHEN created_by_fk IS NULL THEN 'none'
            WHEN created_by_fk IN (SELECT id FROM newest) THEN 'inactive'
            WHEN created_by_fk IN (SELECT id FROM bi_users) THEN 'deleted'
            ELSE 'unknown' END AS owner_state,
       CASE WHEN changed_by_fk IN (SELECT id FROM in_use) THEN changed_by_fk END AS successor_id,
       dependent_charts
FROM assets
WHERE created_by_fk IS NULL OR created_by_fk NOT IN (SELECT id FROM in_use)

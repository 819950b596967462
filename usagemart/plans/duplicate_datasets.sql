-- Datasets with an equal definition on one database, compared pair by pair.
WITH charts AS (SELECT DISTINCT id, datasource_id FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts) AND datasource_type = 'table'),
datasets AS (
    SELECT DISTINCT id, database_id, lower(schema) AS schema, lower(table_name) AS table_name, template_params,
           trim(regexp_replace(lower(replace(sql, '-- Note: Unless you save your query, these tabs will NOT persist if you clear your cookies or change browsers.', '')),
                '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]+', ' ', 'g')) AS text
    FROM bi_datasets WHERE extract_date = (SELECT max(extract_date) FROM bi_datasets)),
counted AS (SELECT *, (SELECT count(*) FROM charts c WHERE c.datasource_id = d.id) AS charts FROM datasets d),
same AS (
    SELECT a.id, a.database_id, a.charts, b.id AS other, b.charts AS other_charts
    FROM counted a JOIN counted b ON a.database_id = b.database_id AND a.schema IS NOT DISTINCT FROM b.schema
     AND ((a.text IS NULL AND b.text IS NULL AND a.table_name = b.table_name)
          OR (a.text = b.text AND a.template_params IS NOT DISTINCT FROM b.template_params))),
best AS (
    SELECT id, database_id, charts, count(*) AS group_size, first(other ORDER BY other_charts DESC, other) AS keep_id
    FROM same GROUP BY ALL HAVING count(*) > 1)
SELECT id AS dataset_id, database_id, keep_id, group_size, charts, CASE WHEN id = keep_id THEN 0 ELSE charts END AS charts_to_move
FROM best

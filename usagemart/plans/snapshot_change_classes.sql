-- Inserted, updated, deleted and revived members between consecutive extracts of each extract table.
SELECT DISTINCT * FROM (
    SELECT 'bi_users' AS table_name, e.d AS extract_date, x.id,
       CASE WHEN c.id IS NOT NULL AND p.id IS NULL AND NOT EXISTS (SELECT 1 FROM bi_users o WHERE o.id = x.id AND o.extract_date < e.d) THEN 'inserted'
            WHEN c.id IS NOT NULL AND p.id IS NULL THEN 'revived'
            WHEN c.id IS NULL AND p.id IS NOT NULL THEN 'deleted'
            WHEN (SELECT count(*) FROM (SELECT * EXCLUDE (extract_date) FROM bi_users WHERE id = x.id AND extract_date = e.d
                                        UNION SELECT * EXCLUDE (extract_date) FROM bi_users WHERE id = x.id AND extract_date = e.p)) > 1 THEN 'updated'
       END AS change_class
FROM (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT extract_date AS d FROM bi_users)) e
JOIN (SELECT DISTINCT id, extract_date FROM bi_users) x ON x.extract_date IN (e.d, e.p)
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_users) c ON c.id = x.id AND c.extract_date = e.d
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_users) p ON p.id = x.id AND p.extract_date = e.p
WHERE e.p IS NOT NULL
    UNION ALL
    SELECT 'bi_databases' AS table_name, e.d AS extract_date, x.id,
       CASE WHEN c.id IS NOT NULL AND p.id IS NULL AND NOT EXISTS (SELECT 1 FROM bi_databases o WHERE o.id = x.id AND o.extract_date < e.d) THEN 'inserted'
            WHEN c.id IS NOT NULL AND p.id IS NULL THEN 'revived'
            WHEN c.id IS NULL AND p.id IS NOT NULL THEN 'deleted'
            WHEN (SELECT count(*) FROM (SELECT * EXCLUDE (extract_date) FROM bi_databases WHERE id = x.id AND extract_date = e.d
                                        UNION SELECT * EXCLUDE (extract_date) FROM bi_databases WHERE id = x.id AND extract_date = e.p)) > 1 THEN 'updated'
       END AS change_class
FROM (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT extract_date AS d FROM bi_databases)) e
JOIN (SELECT DISTINCT id, extract_date FROM bi_databases) x ON x.extract_date IN (e.d, e.p)
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_databases) c ON c.id = x.id AND c.extract_date = e.d
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_databases) p ON p.id = x.id AND p.extract_date = e.p
WHERE e.p IS NOT NULL
    UNION ALL
    SELECT 'bi_datasets' AS table_name, e.d AS extract_date, x.id,
       CASE WHEN c.id IS NOT NULL AND p.id IS NULL AND NOT EXISTS (SELECT 1 FROM bi_datasets o WHERE o.id = x.id AND o.extract_date < e.d) THEN 'inserted'
            WHEN c.id IS NOT NULL AND p.id IS NULL THEN 'revived'
            WHEN c.id IS NULL AND p.id IS NOT NULL THEN 'deleted'
            WHEN (SELECT count(*) FROM (SELECT * EXCLUDE (extract_date) FROM bi_datasets WHERE id = x.id AND extract_date = e.d
                                        UNION SELECT * EXCLUDE (extract_date) FROM bi_datasets WHERE id = x.id AND extract_date = e.p)) > 1 THEN 'updated'
       END AS change_class
FROM (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT extract_date AS d FROM bi_datasets)) e
JOIN (SELECT DISTINCT id, extract_date FROM bi_datasets) x ON x.extract_date IN (e.d, e.p)
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_datasets) c ON c.id = x.id AND c.extract_date = e.d
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_datasets) p ON p.id = x.id AND p.extract_date = e.p
WHERE e.p IS NOT NULL
    UNION ALL
    SELECT 'bi_charts' AS table_name, e.d AS extract_date, x.id,
       CASE WHEN c.id IS NOT NULL AND p.id IS NULL AND NOT EXISTS (SELECT 1 FROM bi_charts o WHERE o.id = x.id AND o.extract_date < e.d) THEN 'inserted'
            WHEN c.id IS NOT NULL AND p.id IS NULL THEN 'revived'
            WHEN c.id IS NULL AND p.id IS NOT NULL THEN 'deleted'
            WHEN (SELECT count(*) FROM (SELECT * EXCLUDE (extract_date) FROM bi_charts WHERE id = x.id AND extract_date = e.d
                                        UNION SELECT * EXCLUDE (extract_date) FROM bi_charts WHERE id = x.id AND extract_date = e.p)) > 1 THEN 'updated'
       END AS change_class
FROM (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT extract_date AS d FROM bi_charts)) e
JOIN (SELECT DISTINCT id, extract_date FROM bi_charts) x ON x.extract_date IN (e.d, e.p)
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_charts) c ON c.id = x.id AND c.extract_date = e.d
LEFT JOIN (SELECT DISTINCT id, extract_date FROM bi_charts) p ON p.id = x.id AND p.extract_date = e.p
WHERE e.p IS NOT NULL
) WHERE change_class IS NOT NULL

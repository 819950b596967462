-- Key health per table and extract; the query log is one group with a NULL extract date.
SELECT * FROM (
    SELECT 'bi_users' AS table_name, t.extract_date AS extract_date, count(*) AS row_count,
           count(*) FILTER (WHERE id IS NULL) AS null_ids, count(DISTINCT id) AS distinct_ids,
           count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id) AS repeated_id_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bi_users x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date)) AS identical_repeats,
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM bi_users x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
    FROM bi_users t GROUP BY t.extract_date
) UNION ALL SELECT * FROM (
    SELECT 'bi_databases' AS table_name, t.extract_date AS extract_date, count(*) AS row_count,
           count(*) FILTER (WHERE id IS NULL) AS null_ids, count(DISTINCT id) AS distinct_ids,
           count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id) AS repeated_id_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bi_databases x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date)) AS identical_repeats,
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM bi_databases x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
    FROM bi_databases t GROUP BY t.extract_date
) UNION ALL SELECT * FROM (
    SELECT 'bi_datasets' AS table_name, t.extract_date AS extract_date, count(*) AS row_count,
           count(*) FILTER (WHERE id IS NULL) AS null_ids, count(DISTINCT id) AS distinct_ids,
           count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id) AS repeated_id_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bi_datasets x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date)) AS identical_repeats,
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM bi_datasets x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
    FROM bi_datasets t GROUP BY t.extract_date
) UNION ALL SELECT * FROM (
    SELECT 'bi_charts' AS table_name, t.extract_date AS extract_date, count(*) AS row_count,
           count(*) FILTER (WHERE id IS NULL) AS null_ids, count(DISTINCT id) AS distinct_ids,
           count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id) AS repeated_id_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bi_charts x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date)) AS identical_repeats,
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM bi_charts x WHERE x.extract_date IS NOT DISTINCT FROM t.extract_date) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
    FROM bi_charts t GROUP BY t.extract_date
) UNION ALL
SELECT 'bi_query_log' AS table_name, CAST(NULL AS DATE) AS extract_date, count(*) AS row_count,
       count(*) FILTER (WHERE id IS NULL) AS null_ids, count(DISTINCT id) AS distinct_ids,
       count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id) AS repeated_id_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bi_query_log)) AS identical_repeats,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM bi_query_log) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
FROM bi_query_log

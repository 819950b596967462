-- SQL texts run by two or more queries after normalizing case and white space.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
n AS (
    SELECT user_id, database_id,
           trim(regexp_replace(lower(replace(sql, '-- Note: Unless you save your query, these tabs will NOT persist if you clear your cookies or change browsers.', '')),
                '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]+', ' ', 'g')) AS normalized_sql
    FROM cur WHERE sql IS NOT NULL
)
SELECT normalized_sql, count(*) AS queries, count(DISTINCT user_id) AS users, count(DISTINCT database_id) AS databases,
       CAST(length(normalized_sql) AS INTEGER) AS text_length
FROM n GROUP BY normalized_sql HAVING count(*) >= 2

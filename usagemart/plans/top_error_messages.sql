-- The twenty most frequent error messages by first line.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
g AS (
    SELECT regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1), '^[ \t]+|[ \t]+$', '', 'g') AS first_line,
           count(*) AS queries, count(DISTINCT user_id) AS users, count(DISTINCT database_id) AS databases
    FROM cur WHERE error_message IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY queries DESC, first_line ASC) AS INTEGER) AS rank, first_line, queries, users, databases
FROM g ORDER BY queries DESC, first_line ASC LIMIT 20

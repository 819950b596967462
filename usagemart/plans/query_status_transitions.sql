-- Status moves between consecutive distinct versions of each query, counted on the later version's database.
WITH v AS (
    SELECT DISTINCT id, changed_on, extracted_at, status, database_id FROM bi_query_log WHERE id IS NOT NULL
),
steps AS (
    SELECT id, database_id, status AS to_status,
           lag(status) OVER (PARTITION BY id ORDER BY changed_on NULLS FIRST, extracted_at NULLS FIRST, status NULLS FIRST) AS from_status,
           row_number() OVER (PARTITION BY id ORDER BY changed_on NULLS FIRST, extracted_at NULLS FIRST, status NULLS FIRST) AS n
    FROM v
)
SELECT database_id, from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS queries
FROM steps WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY database_id, from_status, to_status

-- Exact distinct users and queries per database and New York day.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST((changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS local_date, database_id,
       count(DISTINCT user_id) AS users, count(*) AS queries
FROM cur WHERE changed_on IS NOT NULL
GROUP BY 1, 2

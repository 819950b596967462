-- Peak running queries per database and UTC day, checked at every start, end and midnight (brute force).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
iv AS (
    SELECT database_id, start_running_time AS s, end_time AS e FROM cur
    WHERE start_running_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_running_time
),
days AS (
    SELECT DISTINCT database_id, g.day
    FROM iv, generate_series(CAST(floor(s / 86400000) AS BIGINT), CAST(ceil(e / 86400000) AS BIGINT) - 1) AS g(day)
),
cand AS (
    SELECT database_id, s AS t FROM iv UNION SELECT database_id, e FROM iv
    UNION SELECT database_id, CAST(day * 86400000 AS DECIMAL(20,6)) FROM days
),
counted AS (
    SELECT c.database_id, CAST(floor(c.t / 86400000) AS BIGINT) AS day, c.t,
           (SELECT count(*) FROM iv WHERE iv.database_id = c.database_id AND iv.s <= c.t AND c.t < iv.e) AS n
    FROM cand c
),
best AS (
    SELECT database_id, day, max(n) AS peak FROM counted GROUP BY database_id, day
)
SELECT b.database_id, CAST(DATE '1970-01-01' + CAST(b.day AS INTEGER) AS DATE) AS day, b.peak AS peak_running,
       CAST(min(c.t) AS DECIMAL(20,6)) AS peak_at
FROM best b JOIN counted c ON c.database_id = b.database_id AND c.day = b.day AND c.n = b.peak
WHERE b.peak > 0
GROUP BY b.database_id, b.day, b.peak

-- Per local month: charts created, charts last edited and their editors.
WITH charts AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts)),
created AS (
    SELECT CAST(date_trunc('month', (created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') AS DATE) AS month_start, count(DISTINCT id) AS created
    FROM charts WHERE created_on IS NOT NULL GROUP BY 1
),
edited AS (
    SELECT CAST(date_trunc('month', (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') AS DATE) AS month_start, count(DISTINCT id) FILTER (changed_on > created_on) AS edited,
           count(DISTINCT changed_by_fk) FILTER (changed_on > created_on) AS editors
    FROM charts WHERE changed_on IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.month_start, e.month_start) AS month_start, coalesce(c.created, 0) AS created,
       coalesce(e.edited, 0) AS edited, coalesce(e.editors, 0) AS editors
FROM created c FULL OUTER JOIN edited e ON c.month_start = e.month_start

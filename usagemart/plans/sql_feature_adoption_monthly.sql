-- Per local month: queries using each SQL feature.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
f AS (
    SELECT CAST(date_trunc('month', (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') AS DATE) AS month_start, coalesce(regexp_matches(lower(executed_sql), 'with\s+[\w*.]*\s+as'), false) AS has_cte,
       coalesce(regexp_matches(lower(executed_sql), 'count\s*\('), false) AS has_count,
       coalesce(regexp_matches(lower(executed_sql), 'avg\s*\('), false) AS has_avg,
       coalesce(regexp_matches(lower(executed_sql), 'sum\s*\('), false) AS has_sum,
       coalesce(regexp_matches(lower(executed_sql), 'max\s*\('), false) AS has_max,
       coalesce(regexp_matches(lower(executed_sql), 'min\s*\('), false) AS has_min,
       coalesce(regexp_matches(lower(executed_sql), 'row_number\s'), false) AS has_row_number,
       coalesce(regexp_matches(lower(executed_sql), '\sjoin\s'), false) AS has_join,
       coalesce(regexp_matches(lower(executed_sql), 'group\s+by\s'), false) AS has_group_by,
       coalesce(regexp_matches(lower(executed_sql), 'having\s'), false) AS has_having,
       coalesce(regexp_matches(lower(executed_sql), 'order\s+by\s'), false) AS has_order_by
    FROM cur WHERE changed_on IS NOT NULL
)
SELECT month_start, count(*) AS queries, count(*) FILTER (WHERE has_cte) AS has_cte,
       count(*) FILTER (WHERE has_count) AS has_count, count(*) FILTER (WHERE has_avg) AS has_avg,
       count(*) FILTER (WHERE has_sum) AS has_sum, count(*) FILTER (WHERE has_max) AS has_max,
       count(*) FILTER (WHERE has_min) AS has_min, count(*) FILTER (WHERE has_row_number) AS has_row_number,
       count(*) FILTER (WHERE has_join) AS has_join, count(*) FILTER (WHERE has_group_by) AS has_group_by,
       count(*) FILTER (WHERE has_having) AS has_having, count(*) FILTER (WHERE has_order_by) AS has_order_by
FROM f GROUP BY month_start

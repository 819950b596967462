-- Query dimension: 11 feature flags on the lower-cased executed SQL, limit, success and error, dense keys.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY id) AS sk_superset_query_details, id AS nk_superset_query_details,
       coalesce(regexp_matches(lower(executed_sql), 'with\s+[\w*.]*\s+as'), false) AS has_cte,
       coalesce(regexp_matches(lower(executed_sql), 'count\s*\('), false) AS has_count,
       coalesce(regexp_matches(lower(executed_sql), 'avg\s*\('), false) AS has_avg,
       coalesce(regexp_matches(lower(executed_sql), 'sum\s*\('), false) AS has_sum,
       coalesce(regexp_matches(lower(executed_sql), 'max\s*\('), false) AS has_max,
       coalesce(regexp_matches(lower(executed_sql), 'min\s*\('), false) AS has_min,
       coalesce(regexp_matches(lower(executed_sql), 'row_number\s'), false) AS has_row_number,
       coalesce(regexp_matches(lower(executed_sql), '\sjoin\s'), false) AS has_join,
       coalesce(regexp_matches(lower(executed_sql), 'group\s+by\s'), false) AS has_group_by,
       coalesce(regexp_matches(lower(executed_sql), 'having\s'), false) AS has_having,
       coalesce(regexp_matches(lower(executed_sql), 'order\s+by\s'), false) AS has_order_by,
       limiting_factor, "limit", coalesce(status = 'success', false) AS has_succeeded, error_message,
       TIMESTAMP '2026-03-09 08:00:00' AS updated_at
FROM cur

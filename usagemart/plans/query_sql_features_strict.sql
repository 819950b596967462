-- Strict feature flags of each current query's executed SQL: any case, word boundary, row_number( calls.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT id,
       coalesce(regexp_matches(executed_sql, '(?i)\bwith\s+[\w*.]*\s+as'), false) AS has_cte,
       coalesce(regexp_matches(executed_sql, '(?i)\bcount\s*\('), false) AS has_count,
       coalesce(regexp_matches(executed_sql, '(?i)\bavg\s*\('), false) AS has_avg,
       coalesce(regexp_matches(executed_sql, '(?i)\bsum\s*\('), false) AS has_sum,
       coalesce(regexp_matches(executed_sql, '(?i)\bmax\s*\('), false) AS has_max,
       coalesce(regexp_matches(executed_sql, '(?i)\bmin\s*\('), false) AS has_min,
       coalesce(regexp_matches(executed_sql, '(?i)\brow_number\s*\('), false) AS has_row_number,
       coalesce(regexp_matches(executed_sql, '(?i)\sjoin\s'), false) AS has_join,
       coalesce(regexp_matches(executed_sql, '(?i)\bgroup\s+by\s'), false) AS has_group_by,
       coalesce(regexp_matches(executed_sql, '(?i)\bhaving\s'), false) AS has_having,
       coalesce(regexp_matches(executed_sql, '(?i)\border\s+by\s'), false) AS has_order_by
FROM cur

-- Dense keys 1..n for every distinct query id in id order.
SELECT id, row_number() OVER (ORDER BY id) AS sk FROM (SELECT DISTINCT id FROM bi_query_log WHERE id IS NOT NULL)

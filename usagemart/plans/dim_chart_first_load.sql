-- First load of the chart dimension: name and description per chart, dense keys in id order.
WITH c AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts))
SELECT row_number() OVER (ORDER BY id) AS sk_superset_chart_details, id AS nk_superset_chart_details,
       slice_name AS chart_name, description AS chart_description, false AS is_deleted,
       TIMESTAMP '2026-03-09 08:00:00' AS updated_at
FROM c

-- Per user: charts created and charts last changed, with the username.
WITH charts AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_charts WHERE extract_date = (SELECT max(extract_date) FROM bi_charts)),
users AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users)),
ids AS (SELECT created_by_fk AS user_id FROM charts UNION SELECT changed_by_fk FROM charts)
SELECT i.user_id, u.username,
       (SELECT count(DISTINCT id) FROM charts c WHERE c.created_by_fk = i.user_id) AS created,
       (SELECT count(DISTINCT id) FROM charts c WHERE c.changed_by_fk = i.user_id) AS last_changed
FROM ids i LEFT JOIN users u ON u.id = i.user_id
WHERE i.user_id IS NOT NULL

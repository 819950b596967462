-- First load of the user dimension: dense keys in id order, stamped 2026-03-09 08:00.
WITH u AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users))
SELECT row_number() OVER (ORDER BY id) AS sk_superset_user, id AS nk_superset_user, false AS is_deleted,
       (created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS created_on, email AS user_email, first_name || ' ' || last_name AS full_name, username,
       TIMESTAMP '2026-03-09 08:00:00' AS updated_at, active AS is_active
FROM u

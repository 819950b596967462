-- The newest user extract, created_on and changed_on in New York time, stamped 2026-03-09 08:00.
WITH u AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_users WHERE extract_date = (SELECT max(extract_date) FROM bi_users))
SELECT id, active, (changed_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS changed_on, (created_on AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS created_on, email, fail_login_count,
       first_name, last_login, last_name, login_count, username, TIMESTAMP '2026-03-09 08:00:00' AS dw_loaded_at
FROM u

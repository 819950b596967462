-- Connections whose URI exposes a password, with a masked URI for each.
WITH dbs AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM bi_databases WHERE extract_date = (SELECT max(extract_date) FROM bi_databases)),
parts AS (
    SELECT id, database_name, sqlalchemy_uri,
           regexp_extract(sqlalchemy_uri, '(?s)^(.*?://[^:]*:)(.*)(@[^@]*)$', 1) AS head,
           regexp_extract(sqlalchemy_uri, '(?s)^(.*?://[^:]*:)(.*)(@[^@]*)$', 2) AS pwd,
           regexp_extract(sqlalchemy_uri, '(?s)^(.*?://[^:]*:)(.*)(@[^@]*)$', 3) AS tail,
           regexp_matches(sqlalchemy_uri, '(?s)^(.*?://[^:]*:)(.*)(@[^@]*)$') AS has_parts
    FROM dbs
)
SELECT id, database_name, coalesce(has_parts AND length(pwd) > 0 AND pwd <> 'XXXXXXXXXX', false) AS has_password,
       CASE WHEN has_parts AND length(pwd) > 0 THEN head || 'XXXXXXXXXX' || tail ELSE sqlalchemy_uri END AS masked_uri
FROM parts

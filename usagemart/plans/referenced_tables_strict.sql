-- Names after whole-word FROM / JOIN in any case and optional Unicode white space: runs of word
-- characters, '$', '.' and double-quoted parts, lower-cased without quotes, in order of first occurrence.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_on DESC NULLS LAST, extracted_at DESC NULLS LAST) AS rn
        FROM bi_query_log WHERE id IS NOT NULL
    ) WHERE rn = 1
),
found AS (
    SELECT id, unnest(regexp_extract_all(
               replace(sql, '-- Note: Unless you save your query, these tabs will NOT persist if you clear your cookies or change browsers.', ''),
               '(?i)\b(?:from|join)\b[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*((?:[\p{L}\p{M}\p{N}\p{Pc}$.]|"[^"]*")+)', 1)) AS raw,
           generate_subscripts(regexp_extract_all(
               replace(sql, '-- Note: Unless you save your query, these tabs will NOT persist if you clear your cookies or change browsers.', ''),
               '(?i)\b(?:from|join)\b[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*((?:[\p{L}\p{M}\p{N}\p{Pc}$.]|"[^"]*")+)', 1), 1) AS k
    FROM cur WHERE sql IS NOT NULL
),
named AS (SELECT id, replace(lower(raw), '"', '') AS table_name, k FROM found)
SELECT id, table_name, CAST(row_number() OVER (PARTITION BY id ORDER BY min(k)) AS INTEGER) AS position
FROM named GROUP BY id, table_name

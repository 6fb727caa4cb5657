-- Each snapshot's properties as strict JSON, null if unreadable. DuckDB's reader also takes NaN,
-- Infinity and trailing commas, so these are looked for outside the strings.
SELECT * EXCLUDE (text, bare),
    CASE WHEN json_valid(text) AND regexp_matches(bare, '^\s*\{')
        AND NOT regexp_matches(bare, '(?i)nan|inf|,\s*[\]}]') THEN text END AS object
FROM (
    SELECT *, replace(ampl_user_data, '''', '"') AS text,
        regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS bare
    FROM user_snapshots
)

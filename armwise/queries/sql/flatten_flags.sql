-- uses: extract_flags
SELECT flag_name,
    count(*) FILTER (flag_value) AS n_true,
    count(*) FILTER (NOT flag_value) AS n_false,
    (SELECT count(*) FROM user_snapshots) - count(flag_value) AS n_null
FROM extract_flags
GROUP BY flag_name

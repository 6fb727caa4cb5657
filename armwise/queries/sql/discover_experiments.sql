-- uses: extract_flags
SELECT flag_name AS experiment, count(*) AS n_snapshots, count(DISTINCT file_name) AS n_files,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM extract_flags JOIN user_snapshots USING (file_name, line_no)
WHERE starts_with(flag_name, 'exp')
GROUP BY flag_name

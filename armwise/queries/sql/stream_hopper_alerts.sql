-- uses: snapshot_arms
SELECT experiment, user_id,
    count(*) FILTER (arm = 0) AS n_snapshots_a, count(*) FILTER (arm = 1) AS n_snapshots_b,
    min(file_date) FILTER (arm = 0) AS first_date_a, min(file_date) FILTER (arm = 1) AS first_date_b
FROM snapshot_arms JOIN user_snapshots USING (file_name, line_no)
WHERE user_id IS NOT NULL
GROUP BY experiment, user_id
HAVING min(arm) < max(arm)

-- uses: arm_codes
SELECT experiment, file_date, arm, count(DISTINCT user_id) AS n_users FROM arm_codes GROUP BY ALL

-- uses: arm_codes
SELECT experiment, user_id, min(arm) AS arm, min(file_date) AS first_day,
    count(DISTINCT file_date) AS active_days
FROM arm_codes
GROUP BY experiment, user_id
HAVING min(arm) = max(arm) AND min(arm) >= 0

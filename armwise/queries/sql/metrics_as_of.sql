-- Every user's arm and metrics as they stood at the end of each date.
-- uses: latest_snapshot, arm_codes, join_activity_corrected
SELECT experiment, metric, as_of, arm, value
FROM (
    SELECT experiment, as_of, user_id, arm, sum(price_usd)::DOUBLE AS arpu,
        sum(messages_count)::DOUBLE AS messages,
        bool_or(file_date = first_day + 1)::DOUBLE AS user_retention
    FROM (
        SELECT experiment, as_of, user_id, min(arm) AS arm, min(file_date) AS first_day
        FROM arm_codes
        JOIN (SELECT DISTINCT file_date AS as_of FROM latest_snapshot) ON file_date <= as_of
        GROUP BY experiment, as_of, user_id
        HAVING min(arm) = max(arm) AND min(arm) >= 0
    )
    JOIN join_activity_corrected USING (user_id)
    WHERE file_date <= as_of
    GROUP BY ALL
) UNPIVOT (value FOR metric IN (arpu, messages, user_retention))

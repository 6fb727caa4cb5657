-- uses: arm_codes, join_activity_corrected
WITH periods AS (
    SELECT experiment, coalesce(starts_on, DATE '0001-01-01') AS opens,
        coalesce(ends_on, DATE '9999-12-31') AS closes
    FROM experiment_plans
), members AS (
    SELECT experiment, user_id, opens, closes, min(arm) AS arm, min(file_date) AS first_day
    FROM arm_codes JOIN periods USING (experiment)
    WHERE file_date BETWEEN opens AND closes
    GROUP BY experiment, user_id, opens, closes
    HAVING min(arm) = max(arm) AND min(arm) >= 0
), measured AS (
    SELECT experiment, user_id, arm, sum(price_usd)::DOUBLE AS arpu,
        sum(messages_count)::DOUBLE AS messages,
        bool_or(file_date = first_day + 1)::DOUBLE AS user_retention
    FROM members JOIN join_activity_corrected USING (user_id)
    WHERE file_date BETWEEN opens AND closes
    GROUP BY ALL
)
SELECT experiment, metric, count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
    avg(value) FILTER (arm = 0) AS mean_a, avg(value) FILTER (arm = 1) AS mean_b,
    mean_b - mean_a AS delta
FROM (SELECT experiment, unnest(['arpu', 'messages', 'user_retention']) AS metric FROM periods)
LEFT JOIN (
    FROM measured UNPIVOT (value FOR metric IN (arpu, messages, user_retention))
) USING (experiment, metric)
GROUP BY experiment, metric

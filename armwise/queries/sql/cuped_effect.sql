-- uses: arm_codes, join_activity_corrected
SELECT experiment, metric, count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
    avg(y) FILTER (arm = 1) - avg(y) FILTER (arm = 0) AS delta,
    if(min(x) < max(x), regr_slope(y, x), 0) AS theta,
    delta - theta * (avg(x) FILTER (arm = 1) - avg(x) FILTER (arm = 0)) AS adjusted_delta,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y) ** 2, 0) AS variance_removed
FROM (
    SELECT experiment, metric, user_id, arm,
        sum(if(file_date < exposure, amount, 0))::DOUBLE AS x,
        sum(if(file_date >= exposure, amount, 0))::DOUBLE AS y
    FROM (
        SELECT experiment, user_id, min(arm) AS arm, min(file_date) AS exposure
        FROM arm_codes
        WHERE arm >= 0
        GROUP BY experiment, user_id
        HAVING min(arm) = max(arm)
    ) JOIN (
        SELECT user_id, file_date, unnest(['arpu', 'messages']) AS metric,
            unnest([price_usd, messages_count]) AS amount
        FROM join_activity_corrected
    ) USING (user_id)
    GROUP BY ALL
)
GROUP BY experiment, metric
HAVING n_a > 0 AND n_b > 0

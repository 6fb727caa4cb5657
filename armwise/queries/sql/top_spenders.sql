-- uses: user_metrics_corrected
SELECT experiment, arm,
    (row_number() OVER (PARTITION BY experiment, arm ORDER BY value DESC, user_id))::INT AS place,
    user_id, value AS revenue,
    value / sum(value) OVER (PARTITION BY experiment, arm) AS revenue_share
FROM user_metrics_corrected
WHERE metric = 'arpu' AND value > 0
QUALIFY place <= 10

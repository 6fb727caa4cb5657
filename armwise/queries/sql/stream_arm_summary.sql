-- uses: user_metrics_corrected
SELECT experiment, metric, arm, count(*) AS n_users, avg(value) AS mean_value,
    stddev_pop(value) AS sd_value
FROM user_metrics_corrected
GROUP BY ALL

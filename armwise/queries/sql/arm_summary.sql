-- uses: discover_experiments, user_metrics
SELECT experiment, metric, count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
    n_b / nullif(n_a, 0) AS size_ratio,
    avg(value) FILTER (arm = 0) AS mean_a, avg(value) FILTER (arm = 1) AS mean_b,
    stddev_pop(value) FILTER (arm = 0) AS sd_a, stddev_pop(value) FILTER (arm = 1) AS sd_b,
    mean_b - mean_a AS delta
FROM (
    SELECT experiment, unnest(['arpu', 'messages', 'user_retention']) AS metric
    FROM discover_experiments
)
LEFT JOIN user_metrics USING (experiment, metric)
GROUP BY experiment, metric

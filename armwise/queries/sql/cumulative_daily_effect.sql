-- uses: metrics_as_of
SELECT experiment, metric, as_of,
    count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
    avg(value) FILTER (arm = 0) AS mean_a, avg(value) FILTER (arm = 1) AS mean_b,
    mean_b - mean_a AS delta
FROM metrics_as_of
GROUP BY experiment, metric, as_of

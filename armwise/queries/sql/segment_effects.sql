-- uses: user_metrics_corrected, user_segments
SELECT experiment, metric, dimension, segment,
    count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
    avg(value) FILTER (arm = 0) AS mean_a, avg(value) FILTER (arm = 1) AS mean_b,
    mean_b - mean_a AS delta,
    sqrt(var_samp(value) FILTER (arm = 0) / n_a + var_samp(value) FILTER (arm = 1) / n_b)
        AS std_error
FROM user_metrics_corrected JOIN user_segments USING (user_id)
GROUP BY experiment, metric, dimension, segment

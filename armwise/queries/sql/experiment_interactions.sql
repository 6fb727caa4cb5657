-- uses: user_metrics_corrected
SELECT experiment_1, experiment_2, metric,
    coalesce(max(n) FILTER (cell = '00'), 0) AS n_00,
    coalesce(max(n) FILTER (cell = '01'), 0) AS n_01,
    coalesce(max(n) FILTER (cell = '10'), 0) AS n_10,
    coalesce(max(n) FILTER (cell = '11'), 0) AS n_11,
    if(count(mean) = 4, sum(if(cell IN ('00', '11'), mean, -mean)), NULL) AS interaction,
    if(count(var) = 4, sqrt(sum(var / n)), NULL) AS std_error
FROM (
    SELECT one.experiment AS experiment_1, other.experiment AS experiment_2, metric,
        concat(one.arm, other.arm) AS cell,
        count(*) AS n, avg(one.value) AS mean, var_samp(one.value) AS var
    FROM user_metrics_corrected AS one JOIN user_metrics_corrected AS other USING (user_id, metric)
    WHERE one.experiment < other.experiment
    GROUP BY ALL
)
GROUP BY experiment_1, experiment_2, metric

-- uses: user_metrics_corrected
SELECT experiment, metric, upper_limit, count(*) FILTER (value > upper_limit) AS n_limited,
    avg(a) AS mean_a, avg(b) AS mean_b, mean_b - mean_a AS delta,
    sqrt(var_samp(a) / count(a) + var_samp(b) / count(b)) AS std_error
FROM (
    SELECT *, if(arm = 0, least(value, upper_limit), NULL) AS a,
        if(arm = 1, least(value, upper_limit), NULL) AS b
    FROM user_metrics_corrected JOIN (
        SELECT experiment, metric,
            list_sort(list(value))[(99 * count(*) + 99) // 100] AS upper_limit
        FROM user_metrics_corrected
        WHERE metric IN ('arpu', 'messages')
        GROUP BY experiment, metric
    ) USING (experiment, metric)
)
GROUP BY experiment, metric, upper_limit
HAVING count(a) >= 2 AND count(b) >= 2

-- uses: metrics_as_of
SELECT experiment, metric, as_of, delta,
    ln(v / (v + tau ** 2)) / 2 + (tau * delta) ** 2 / (2 * v * (v + tau ** 2)) AS log_ratio,
    least(exp(-max(log_ratio) OVER (PARTITION BY experiment, metric ORDER BY as_of)), 1) AS p_value
FROM (
    SELECT experiment, metric, as_of, sum(if(arm = 1, mean, -mean)) AS delta, sum(var / n) AS v,
        (CASE metric WHEN 'arpu' THEN 0.5 WHEN 'messages' THEN 5 ELSE 0.08 END)::DOUBLE AS tau
    FROM (
        SELECT experiment, metric, as_of, arm, count(*) AS n, avg(value) AS mean,
            var_samp(value) AS var, min(value) < max(value) AS varies
        FROM metrics_as_of
        GROUP BY ALL
    )
    GROUP BY experiment, metric, as_of
    HAVING count(*) FILTER (n >= 2) = 2 AND bool_or(varies)
)

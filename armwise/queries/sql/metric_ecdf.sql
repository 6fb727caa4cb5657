-- uses: user_metrics_corrected
SELECT *,
    sum(n_a) OVER so_far / nullif(sum(n_a) OVER whole, 0) AS cum_share_a,
    sum(n_b) OVER so_far / nullif(sum(n_b) OVER whole, 0) AS cum_share_b
FROM (
    SELECT experiment, metric, value,
        count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b
    FROM user_metrics_corrected
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY experiment, metric),
    so_far AS (PARTITION BY experiment, metric ORDER BY value)

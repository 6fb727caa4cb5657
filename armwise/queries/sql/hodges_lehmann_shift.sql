-- By brute force over the pairs of distinct values.
-- uses: metric_ecdf
SELECT experiment, metric, n_pairs::BIGINT AS n_pairs,
    (min(difference) FILTER (2 * through >= n_pairs)
        + min(difference) FILTER (2 * through > n_pairs)) / 2 AS shift,
    min(difference) FILTER (through >= k) AS ci_lo,
    min(difference) FILTER (through > n_pairs - k) AS ci_hi
FROM (
    SELECT experiment, metric, round(b.value - a.value, 6) AS difference,
        sum(sum(a.n_a * b.n_b)) OVER (PARTITION BY experiment, metric ORDER BY difference)
            AS through
    FROM metric_ecdf AS a JOIN metric_ecdf AS b USING (experiment, metric)
    WHERE metric IN ('arpu', 'messages') AND a.n_a > 0 AND b.n_b > 0
    GROUP BY experiment, metric, difference
) JOIN (
    SELECT experiment, metric, sum(n_a) * sum(n_b) AS n_pairs,
        greatest(floor(n_pairs / 2 - 1.554774 * sqrt(n_pairs * (sum(n_a + n_b) + 1) / 12)), 1) AS k
    FROM metric_ecdf
    GROUP BY experiment, metric
) USING (experiment, metric)
GROUP BY experiment, metric, n_pairs

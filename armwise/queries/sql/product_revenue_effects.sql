-- uses: build_cohorts, join_activity_corrected, debounce_payments_corrected
WITH spending AS (
    SELECT user_id, coalesce(product, 'unknown') AS product, sum(price_usd)::DOUBLE AS spent
    FROM debounce_payments_corrected
    JOIN (SELECT file_name, line_no, product FROM payments) USING (file_name, line_no)
    SEMI JOIN join_activity_corrected USING (user_id, file_date)
    GROUP BY ALL
), everyone AS (
    SELECT experiment, product, arm, coalesce(spent, 0) AS value
    FROM (SELECT DISTINCT experiment, product FROM build_cohorts JOIN spending USING (user_id))
    JOIN build_cohorts USING (experiment)
    LEFT JOIN spending USING (user_id, product)
)
SELECT experiment, product,
    count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
    count(*) FILTER (arm = 0 AND value > 0) AS buyers_a,
    count(*) FILTER (arm = 1 AND value > 0) AS buyers_b,
    avg(value) FILTER (arm = 0) AS mean_a, avg(value) FILTER (arm = 1) AS mean_b,
    mean_b - mean_a AS delta,
    sqrt(var_samp(value) FILTER (arm = 0) / n_a + var_samp(value) FILTER (arm = 1) / n_b)
        AS std_error
FROM everyone
GROUP BY experiment, product
HAVING n_a > 0 AND n_b > 0

-- uses: build_cohorts, join_activity_corrected
SELECT experiment, metric, day_offset::INT AS day_offset,
    count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
    avg(value) FILTER (arm = 0) AS mean_a, avg(value) FILTER (arm = 1) AS mean_b,
    mean_b - mean_a AS delta,
    sqrt(var_samp(value) FILTER (arm = 0) / n_a + var_samp(value) FILTER (arm = 1) / n_b)
        AS std_error
FROM (
    SELECT experiment, arm, day_offset, coalesce(price_usd, 0)::DOUBLE AS arpu,
        coalesce(messages_count, 0)::DOUBLE AS messages,
        (file_date IS NOT NULL)::DOUBLE AS user_retention
    FROM (
        SELECT *, unnest(range(
            (SELECT max(file_date) FROM join_activity_corrected) - first_day + 1
        )) AS day_offset
        FROM build_cohorts
    ) AS eligible
    LEFT JOIN join_activity_corrected AS seen
        ON seen.user_id = eligible.user_id AND file_date = first_day + day_offset::INT
) UNPIVOT (value FOR metric IN (arpu, messages, user_retention))
GROUP BY experiment, metric, day_offset

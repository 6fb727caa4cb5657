-- uses: build_cohorts, join_activity
SELECT experiment, metric, user_id, arm, value
FROM (
    SELECT experiment, user_id, arm, sum(price_usd)::DOUBLE AS arpu,
        sum(messages_count)::DOUBLE AS messages,
        bool_or(file_date = first_day + 1)::DOUBLE AS user_retention
    FROM build_cohorts JOIN join_activity USING (user_id)
    GROUP BY ALL
) UNPIVOT (value FOR metric IN (arpu, messages, user_retention))

-- uses: payment_fates, latest_snapshot, join_activity
SELECT measure, file_date, coalesce(sum(amount), 0)::DECIMAL(28, 6) AS raw_total,
    coalesce(sum(amount) FILTER (NOT is_first), 0)::DECIMAL(28, 6) AS lost_duplicate,
    coalesce(sum(amount) FILTER (is_first AND NOT is_spaced), 0)::DECIMAL(28, 6) AS lost_rapid,
    coalesce(sum(amount) FILTER (is_spaced AND seen IS NULL), 0)::DECIMAL(28, 6) AS lost_unmatched,
    (coalesce(final, 0) - coalesce(sum(amount) FILTER (is_spaced AND seen), 0))::DECIMAL(28, 6)
        AS overcounted,
    coalesce(final, 0)::DECIMAL(28, 6) AS final_total
FROM (
    SELECT 'revenue' AS measure, user_id, file_date, price_usd AS amount, is_first, is_spaced
    FROM payment_fates
    UNION ALL
    SELECT 'messages', user_id, file_date, messages_count, true, true FROM message_counts
)
LEFT JOIN (
    SELECT DISTINCT user_id, file_date, true AS seen FROM latest_snapshot
) USING (user_id, file_date)
LEFT JOIN (
    SELECT 'revenue' AS measure, file_date, sum(price_usd) AS final FROM join_activity GROUP BY ALL
    UNION ALL
    SELECT 'messages', file_date, sum(messages_count)::BIGINT FROM join_activity GROUP BY ALL
) USING (measure, file_date)
GROUP BY measure, file_date, final

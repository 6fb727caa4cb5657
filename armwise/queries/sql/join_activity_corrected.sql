-- uses: latest_snapshot, debounce_payments_corrected
SELECT user_id, file_date, coalesce(sent, 0)::BIGINT AS messages_count,
    coalesce(paid, 0) AS n_payments, coalesce(usd, 0)::DECIMAL(28, 6) AS price_usd
FROM (SELECT DISTINCT user_id, file_date FROM latest_snapshot)
LEFT JOIN (
    SELECT user_id, file_date, sum(messages_count) AS sent FROM message_counts GROUP BY ALL
) USING (user_id, file_date)
LEFT JOIN (
    SELECT user_id, file_date, count(*) AS paid, sum(price_usd) AS usd
    FROM debounce_payments_corrected
    GROUP BY ALL
) USING (user_id, file_date)

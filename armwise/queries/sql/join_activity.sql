-- uses: latest_snapshot, debounce_payments
SELECT user_id, file_date, latest_snapshot.file_name, arms,
    coalesce(messages_count, 0) AS messages_count, insert_id,
    coalesce(price_usd, 0)::DECIMAL(18, 6) AS price_usd
FROM latest_snapshot
LEFT JOIN message_counts USING (user_id, file_date)
LEFT JOIN debounce_payments USING (user_id, file_date)

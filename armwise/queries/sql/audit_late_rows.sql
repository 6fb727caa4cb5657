SELECT dataset, file_date, (file_date - make_timestamp(epoch_us(ts))::DATE)::INT AS lag_days,
    count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY dataset, file_date) AS row_share
FROM (
    SELECT 'users' AS dataset, file_date, ts FROM user_snapshots
    UNION ALL
    SELECT 'payments', file_date, ts FROM payments
)
GROUP BY dataset, file_date, lag_days

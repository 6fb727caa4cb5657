SELECT file_name, line_no, file_date, insert_id, user_id, ts, price_usd
FROM payments
QUALIFY 1 = row_number() OVER (
    PARTITION BY insert_id ORDER BY ts NULLS LAST, file_date, file_name, line_no
)

-- uses: dedup_payments
SELECT *
FROM dedup_payments
WINDOW payer AS (PARTITION BY user_id ORDER BY ts NULLS LAST, insert_id NULLS LAST)
QUALIFY user_id IS NULL OR coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER payer >= 300000, true)

-- uses: dedup_payments
SELECT *
FROM dedup_payments
WINDOW everyone AS (ORDER BY ts NULLS LAST, insert_id NULLS LAST)
QUALIFY coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER everyone >= 300000, true)

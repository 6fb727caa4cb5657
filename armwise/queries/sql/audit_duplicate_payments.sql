-- uses: dedup_payments
SELECT p.insert_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
    min(p.ts) AS first_ts, max(p.ts) AS last_ts,
    count(DISTINCT (p.user_id, p.price_usd)) > 1 AS conflicting,
    coalesce(sum(p.price_usd) FILTER (kept.file_date IS NULL), 0)::DECIMAL(28, 6) AS dropped_usd
FROM payments AS p LEFT JOIN dedup_payments AS kept USING (file_name, line_no)
GROUP BY p.insert_id
HAVING n_rows > 1

-- uses: payment_fates
SELECT file_date, count(*) AS n_payments,
    count(*) FILTER (NOT is_spaced) AS n_dropped,
    coalesce(sum(price_usd) FILTER (NOT is_spaced), 0)::DECIMAL(28, 6) AS dropped_usd,
    count(*) FILTER (NOT is_spaced_for_user) AS n_double_taps,
    coalesce(sum(price_usd) FILTER (NOT is_spaced_for_user), 0)::DECIMAL(28, 6) AS double_tap_usd
FROM payment_fates
WHERE is_first
GROUP BY file_date

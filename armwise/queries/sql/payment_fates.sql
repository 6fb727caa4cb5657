-- Every payment event, with the cleaning steps that it passes.
-- uses: dedup_payments, debounce_payments, debounce_payments_corrected
SELECT payments.*, dedup_payments.file_date IS NOT NULL AS is_first,
    debounce_payments.file_date IS NOT NULL AS is_spaced,
    debounce_payments_corrected.file_date IS NOT NULL AS is_spaced_for_user
FROM payments
LEFT JOIN dedup_payments USING (file_name, line_no)
LEFT JOIN debounce_payments USING (file_name, line_no)
LEFT JOIN debounce_payments_corrected USING (file_name, line_no)

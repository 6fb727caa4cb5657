-- uses: debounce_payments_corrected
SELECT * FROM debounce_payments_corrected

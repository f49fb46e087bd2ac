-- uses: transaction_flags
SELECT * EXCLUDE (structuring_alerted, is_alerted) FROM transaction_flags

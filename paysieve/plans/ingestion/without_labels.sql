-- uses: staged_transactions
SELECT * EXCLUDE (is_laundering, transaction_pattern) FROM staged_transactions

-- uses: staged_transactions
SELECT payment_type, count(*) AS transaction_count FROM staged_transactions WHERE payment_type IS NOT NULL GROUP BY ALL

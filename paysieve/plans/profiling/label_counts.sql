-- uses: staged_transactions
SELECT is_laundering, count(*) AS transaction_count FROM staged_transactions WHERE is_laundering IS NOT NULL
GROUP BY ALL

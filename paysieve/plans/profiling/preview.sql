-- uses: staged_transactions
SELECT * FROM staged_transactions ORDER BY transaction_datetime, COLUMNS(*) LIMIT 5

-- uses: staged_transactions
SELECT * FROM staged_transactions

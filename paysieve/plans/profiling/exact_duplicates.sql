-- uses: staged_transactions
SELECT *, count(*) AS copies FROM staged_transactions GROUP BY ALL HAVING copies > 1

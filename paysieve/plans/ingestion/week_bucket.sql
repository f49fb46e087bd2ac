-- uses: staged_transactions
SELECT *, transaction_date - (isodow(transaction_date) - 1)::INT AS period_start, period_start + 6 AS period_end
FROM staged_transactions
